"""Model training, validation and packaging into publishable bundles."""
