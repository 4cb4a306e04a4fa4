"""Machine learning models. Each is trained on historical data only, saved, and reloaded for inference."""
