"""NumPy helpers that process a single image or block of boxes inside Spark tasks."""
