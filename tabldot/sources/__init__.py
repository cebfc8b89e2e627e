"""Explicit schemas, table readers and partition-aware sinks."""
