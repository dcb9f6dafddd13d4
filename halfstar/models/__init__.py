"""Training, tuning, scoring and persistence of rating models."""
