"""A Spark warehouse that loads a flavour manufacturer's supply chain CSV exports into a validated star schema."""

__version__ = "0.1.0"
