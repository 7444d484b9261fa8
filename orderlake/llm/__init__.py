"""Operators that turn a text corpus into training data for language models.

Documents are DataFrames with an integer ``doc_id`` and a string ``text``. Unless documented
otherwise, all operators follow these conventions:

- Null text is treated as an empty string. Each text is processed in full, so task memory scales
  with the longest document, not with the corpus size.
- Other columns are ignored, so their names cannot collide with an operator's internal columns.
- Cross-document operators use ``doc_id`` as the key. Rows with a null ID are ignored, and rows
  with the same ID are deduplicated by keeping the maximum ``text``.
- Empty input produces an empty result with the usual schema.

The warehouse does not depend on this package.
"""
