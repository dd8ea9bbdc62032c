"""Maintenance jobs that rewrite existing tables without loading new data."""
