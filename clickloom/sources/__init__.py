"""Data sources and sinks: files, the catalog, SQL databases, topics and report stores."""
