"""Structured Streaming versions of the lookups and the harvest."""
