"""Readers of stored tables and saved payloads, and table sinks."""
