"""Models trained on order history, each with evaluation metrics."""
