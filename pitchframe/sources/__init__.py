"""Data sources and sinks: input tables, raw file directories, published tables and the match store."""
