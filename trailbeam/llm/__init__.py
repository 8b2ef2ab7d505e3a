"""Operators that turn a table of documents into training data.

Every operator takes and returns DataFrames; ``jobs`` holds ready-made runs over a folder of tables. A document
table has ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``; operators name the columns they read and leave
any others alone.
"""
