"""Readers and writers: raw batches, CSV files and stored tables."""
