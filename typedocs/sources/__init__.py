"""Readers for watched folders and landing logs, schemas and JSON record parsing."""
