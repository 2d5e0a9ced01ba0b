"""Runnable jobs: each takes a Spark session and the folder holding the tables.

A job reads the tables it needs, runs its plan, writes what it must store
under the session's shared checkpoint folder, and returns a lazy DataFrame
of its result.
"""
