"""Model training, selection, persistence and inference."""
