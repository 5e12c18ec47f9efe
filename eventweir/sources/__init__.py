"""Data sources and sinks: tables, lake zones, topics and archives."""
