"""Reusable DataFrame operators of the catalog jobs."""
