"""Operators that turn a corpus of documents into training data for language models.

They take DataFrames with an integer ``doc_id`` and a ``text`` column, and ignore other columns unless documented
otherwise. Null text is treated as an empty string. The rest of the library does not depend on this package.
"""
