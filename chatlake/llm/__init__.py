"""Text corpus preparation for language-model training: filter, deduplicate, score, mix and pack.

Operators read ``doc_id`` and ``text``, plus ``lang`` or ``source`` where documented. For all operators:

- Null text is treated as empty, and text of any length is processed without truncation.
- A null ``doc_id`` sorts last.
- Every row counts as a document, even if it has a duplicate id or duplicates another row entirely.
- An empty input produces an empty result with the usual schema.
- Extra columns never affect the result, regardless of their names. Operators that return documents
  pass them through; the others ignore them.

Intermediate results that are read more than once are checkpointed under ``spark.checkpoint.dir``, so
losing an executor only reruns tasks of the current step.
"""
