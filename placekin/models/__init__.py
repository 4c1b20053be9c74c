"""Models trained on the z-scores."""
