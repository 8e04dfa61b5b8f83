"""Prepare text corpora for language model training: filter, deduplicate, tokenize and pack.

Operators take a DataFrame with ``doc_id`` (an integer) and ``text``. Unless documented otherwise:

- Null text is treated as empty, and texts of any length are processed without truncation.
- Every row produces a result, including duplicate rows and rows with a null ``doc_id``.
- Empty input produces an empty result with the usual schema.
- Other columns never affect a result. Added columns overwrite existing columns of the same name.
"""
