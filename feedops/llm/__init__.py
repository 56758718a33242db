"""Operators that prepare a text corpus for training language models.

They take a DataFrame of documents with a bigint `doc_id` and a string `text`. All other columns are
ignored or passed through, regardless of name. Nothing else in the library depends on this package.
"""
