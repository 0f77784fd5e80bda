"""Schemas, readers, writers and parsers for all Spark inputs and outputs."""
