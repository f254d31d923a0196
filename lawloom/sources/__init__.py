"""Data sources and sinks: table folders, topics, JSON files and databases."""
