"""Operators that prepare text corpora for training language models.

Each module holds one operator over any table of texts and, below it, the
query that applies the operator to the `documents` or `pages` table.
"""
