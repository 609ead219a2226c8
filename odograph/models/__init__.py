"""Models trained on the trip table."""
