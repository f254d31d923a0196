"""Spark jobs that ingest, publish, search and monitor a corpus of statutes."""

__version__ = "0.2.0"
