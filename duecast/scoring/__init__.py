"""Scoring of closed orders and pre-sale quotes with saved models."""
