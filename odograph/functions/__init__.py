"""Column expressions for timestamps, points, bounding boxes, messages and CSV lines."""
