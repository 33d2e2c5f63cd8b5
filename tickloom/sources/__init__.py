"""Data sources and sinks: the archive, topics, stored tables and receivers."""
