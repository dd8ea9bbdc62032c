"""Analytical reports built on the star schema."""
