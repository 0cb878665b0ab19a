"""Resampler selection, hyperparameter tuning and analysis of past searches."""
