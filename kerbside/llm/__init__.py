"""Operators that prepare text for training language models. Nothing else in the library depends on them.

Conventions shared by all document and page operators:

- Documents are keyed by id. Rows with a null id are dropped and rows that share an id are deduplicated, with a warning
  (:func:`kerbside.llm.documents.deduplicate_by_key`). Null text is treated as an empty string.
- An operator reads and returns only its documented columns, so extra columns can have any
  name. Join on the id to recover them.
- Empty input produces an empty result with the usual schema.
"""
