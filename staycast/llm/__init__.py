"""Corpus preparation for language model training: extraction, filtering, deduplication, tokenization and packing.

The operators take documents as rows of ``doc_id`` and ``text``, and handle edge cases consistently:

* Null text is treated as an empty string, and text is never truncated.
* A null ``doc_id`` is a valid id, and ids need not be unique. A document is identified by its id and text together.
* Duplicate rows each produce a result, and count as duplicates of each other wherever duplication matters.
* Other columns are never read, regardless of their names. Filter operators pass them through unchanged.
* Empty input produces empty output.
"""
