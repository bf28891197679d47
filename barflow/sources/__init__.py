"""Readers and writers: table folders, CSV trees, topics and stored tables."""
