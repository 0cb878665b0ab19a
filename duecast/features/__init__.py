"""Feature engineering: the 46 derived features and the master table that contains them."""
