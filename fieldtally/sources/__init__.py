"""Input table locations and readers."""
