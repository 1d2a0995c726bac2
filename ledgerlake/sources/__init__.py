"""Readers and writers: table scans, file feeds, sinks."""
