"""Data sources and sinks: tables, files, databases and stored output."""
