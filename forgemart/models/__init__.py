"""Models trained on historical events and applied to later events."""
