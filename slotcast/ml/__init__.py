"""Training data, models and the model registry."""
