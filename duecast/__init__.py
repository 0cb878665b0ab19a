"""Duecast: predicts which marketplace orders will arrive after their promised date, on Apache Spark."""

__version__ = "0.1.0"
