"""Generic DataFrame operators, independent of the supply chain domain.

All operators handle data skew, where a single key accounts for a large share of the rows.
"""
