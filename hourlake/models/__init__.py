"""Models trained on events, each with evaluation metrics on held-out data."""
