"""Declared schemas, table readers and writers, and message codecs."""
