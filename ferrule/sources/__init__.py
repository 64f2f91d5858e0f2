"""Readers with explicit schemas and the file sinks of the jobs."""
