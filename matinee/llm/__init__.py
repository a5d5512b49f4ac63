"""Text preprocessing for language model training: filtering, deduplication, sanitisation, tokenisation and search.

A corpus is a DataFrame with ``doc_id`` and ``text`` columns. Unless an operator documents otherwise:

- null text is treated as empty, and long text is never truncated;
- every input row is processed and gets its own result, even with duplicate rows, duplicate ids or null ids;
- an empty corpus produces an empty result with the usual schema;
- other columns are never read, regardless of name. Operators that return the corpus pass them through unchanged.
"""
