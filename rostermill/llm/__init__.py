"""Operators that prepare a text corpus for training a language model.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. All operators follow these
conventions, and each documents its own edge cases:

- Null text is treated as an empty string. Text is never truncated, regardless of length.
- Operators that add columns preserve all rows and columns, and overwrite columns of the same name.
- Operators that return one row per id ignore extra columns and rows with a null id. Rows that
  share an id are treated as duplicates.
- Empty input produces an empty result with the usual schema.

Nothing else in the library depends on this package.
"""
