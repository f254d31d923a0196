"""Structured Streaming jobs.

Each job processes its backlog, stops, and returns the table that it maintains. Rerunning it with the
same ``out_dir`` resumes from its checkpoint. Results do not depend on micro-batch boundaries.
"""
