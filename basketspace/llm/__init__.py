"""Operators that turn a text corpus into training data for language models.

Operators read the ``doc_id`` and ``text`` columns and ignore all others, regardless of name. Null
text is treated as empty, and invalid UTF-8 is replaced with U+FFFD. Unless documented otherwise, a
*word* is a sequence of characters delimited by ASCII whitespace.

Nothing else in the library depends on this subpackage.
"""
