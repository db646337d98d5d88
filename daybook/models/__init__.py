"""Models trained on the event table."""
