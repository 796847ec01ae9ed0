"""Streaming jobs (``jobs``), restart-safe sinks (``sinks``) and exactly-once
file ingest (``ingest``)."""
