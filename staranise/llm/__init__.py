"""Preparing text corpora for training: deduplication, filtering, mixing, search and tokenisation.

Unlike the warehouse jobs, these operators run Python on the executors, which need the ``llm`` extra installed.
"""
