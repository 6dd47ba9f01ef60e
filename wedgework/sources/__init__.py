"""Readers and writers. Paths may be any URI supported by a Hadoop-compatible file system."""
