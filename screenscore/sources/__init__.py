"""Readers and writers at the edges: topic records, archive files, titles, result tables."""
