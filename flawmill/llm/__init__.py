"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, an operator takes a DataFrame with an integer ``doc_id`` and a ``text`` column, and:

- a *word* is a sequence of characters other than ASCII whitespace (space, and tab through carriage return);
- null text is treated as an empty string, and text is never truncated, regardless of length;
- every input row is processed, so duplicate rows produce duplicate results and null ids are preserved;
- other columns are ignored, regardless of name; the ``drop_*`` filters pass them through unchanged;
- an empty DataFrame produces an empty result with the usual schema.

``queries`` applies each operator to a directory of tables. Nothing outside this package imports it.
"""
