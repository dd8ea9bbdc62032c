"""Schemas and input formats for the seven source systems."""
