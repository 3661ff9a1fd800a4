"""Data sources and sinks: data folders, the timing API and catalog tables."""
