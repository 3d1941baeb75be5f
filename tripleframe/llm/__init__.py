"""Prepare text corpora for training language models: filter, deduplicate, mix and tokenize.

Operators take a DataFrame of documents with an integer ``doc_id`` column and a ``text`` column.
Unless documented otherwise:

- Null text is treated as empty, and text is never truncated.
- Every row is treated as a document, even if it is a duplicate or has a null or non-unique
  ``doc_id``.
- Empty input produces an empty result with the usual schema.
- Extra columns never affect the result. Reports drop them, and operators that return documents
  pass them through, except that an output column overwrites an input column of the same name.
"""
