"""Streaming jobs that update tables as records arrive. They never drop late data and resume after a restart."""
