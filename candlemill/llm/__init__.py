"""Text corpus preprocessing for language model training.

The operators take DataFrames of documents (``doc_id``, ``text``) or web pages (``url``, ``html``). There are two
kinds:

- Row-level operators add columns, replacing any existing columns with the same names. They return every row,
  regardless of its id.
- Cross-document operators read only ``doc_id`` and ``text``, and return results keyed by ``doc_id``. Rows with a null
  id cannot be referenced and are dropped. Rows with the same id and text count as one document.

Null text is always treated as an empty string. Nothing else in the library depends on this package.
"""
