"""Corpus preparation for language-model training: filtering, deduplication, mixing, packing and sharding.

Operators take a DataFrame of documents with a bigint ``doc_id`` and a string ``text``; some also read ``lang`` or
``source``. Each operator documents its own edge cases, and all of them follow these conventions:

- Null text is treated as empty. A word is a run of characters other than ASCII whitespace.
- Texts are never truncated. Empty input produces empty output.
- Extra columns may have any name. If an operator returns its input columns, a result column overwrites any input
  column of the same name.
"""
