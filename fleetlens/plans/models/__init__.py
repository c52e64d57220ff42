"""Models trained on fleet driving data."""
