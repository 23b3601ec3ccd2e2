"""Operators that prepare a text corpus for training language models.

Documents are DataFrames with ``doc_id`` and ``text`` columns. Operators read only the columns they
explicitly reference, so other columns may have any name. Nothing else in the library depends on
this package.
"""
