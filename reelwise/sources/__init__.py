"""Schemas, file formats and table storage locations."""
