"""The training pipeline as restartable stages, each reading only the persisted output of earlier stages."""
