"""Readers and writers. Paths may point to any Hadoop-compatible file system."""
