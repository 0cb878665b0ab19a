"""Preprocess the master table into model input: impute, clip, encode and scale, all fitted on the train split only."""
