"""Readers and writers: declared schemas for every input table, typed ingest, sinks."""
