"""Readers and writers: raw exports, the CSV export, and the warehouse layout."""
