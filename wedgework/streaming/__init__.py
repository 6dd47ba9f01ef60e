"""Structured Streaming jobs that incrementally maintain graphs, motifs and motif counts."""
