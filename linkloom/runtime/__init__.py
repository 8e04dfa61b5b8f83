"""Shared Spark utilities: temporary storage, skew-resistant joins and distributed sorting."""
