"""Models trained on historical issues and pull requests."""
