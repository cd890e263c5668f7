"""Prepare a text corpus for language-model training: score, filter, deduplicate, search, tokenize and pack.

Unless documented otherwise, operators read ``doc_id`` and ``text`` and handle edge cases as follows:

- Each row is one document. Duplicate rows and rows with duplicate or null ids each get their own result.
- Null text is treated as empty, and long text is never truncated.
- Empty input produces an empty result with the usual schema.
- Other columns are never read. Added columns overwrite existing columns of the same name.
"""
