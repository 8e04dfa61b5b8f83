"""Structured Streaming jobs that incrementally update stored tables.

No job uses a watermark: rows may be duplicated or arrive arbitrarily late. The final stored result
is independent of micro-batch boundaries, arrival order and restarts.
"""
