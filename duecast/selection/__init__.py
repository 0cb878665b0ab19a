"""Feature statistics, drift monitoring and multi-stage feature selection."""
