"""Training, inference, evaluation and persistence for the forecast models."""
