"""Schemas, readers and writers for the request log and its lookup tables."""
