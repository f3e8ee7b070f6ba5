"""Restartable streaming jobs that incrementally update tables as extracts arrive."""
