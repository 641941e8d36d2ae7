"""Text preprocessing for language model training: filtering, deduplication, mixing and tokenization.

The operators take a DataFrame of documents with ``doc_id`` and ``text``. Unless documented otherwise:

* Each row is evaluated on its own text and produces one output row, even if it is a duplicate or has a null id.
* Null text is treated as empty, and texts are never truncated.
* Empty input gives empty output.
* Scoring operators return ``doc_id`` and their own columns. Operators that filter, redact or upsample
  return exactly the input columns. Additional input columns may therefore have any name.

Nothing else in the library imports this subpackage.
"""
