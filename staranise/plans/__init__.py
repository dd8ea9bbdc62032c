"""Definitions and build logic for the warehouse's 28 tables across four layers."""
