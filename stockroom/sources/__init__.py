"""Declared schemas, table reading, catalog loading, demo data and JSON export."""
