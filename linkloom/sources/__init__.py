"""Readers and writers for dumps, saved graphs, rankings and tables."""
