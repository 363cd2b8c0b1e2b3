"""Models trained on event data: recommendations, predictions and anomaly scores."""
