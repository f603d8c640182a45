"""Data sources and sinks: tables, providers, files, documents and databases."""
