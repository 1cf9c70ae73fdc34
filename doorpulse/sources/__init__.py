"""Readers and writers for logger files, features, baselines, models and results."""
