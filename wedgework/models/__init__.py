"""Models trained on motif counts."""
