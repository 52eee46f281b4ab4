"""DataFrame transforms over state vectors, topic records and change events."""
