"""Data preparation, training, scoring and evaluation for credit default models."""
