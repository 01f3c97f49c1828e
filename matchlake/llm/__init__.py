"""Operators that turn a text corpus into training data. The rest of the library does not use them.

Each operator takes a DataFrame of documents with ``doc_id`` and ``text`` columns. It reads only the
columns it names, so additional columns may have any name. ``queries`` applies the operators to
stored tables.
"""
