"""Test data, pure-Python reference implementations, and comparison helpers."""
