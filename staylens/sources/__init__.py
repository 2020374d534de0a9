"""Readers: declared schemas, table scans, code lists, raw files and archives."""
