"""Data sources and sinks: datasets, landing files, namespaces and their tables."""
