"""Training, inference and persistence for the four models."""
