"""Readers for directories, archives, buckets and the landing tables."""
