"""Text corpus preprocessing for language model training.

Every operator takes a DataFrame of documents with an integer ``doc_id`` and a string ``text``.
Unless its docstring says otherwise:

- Null text is treated as empty, and text is never truncated.
- Words are delimited by ASCII whitespace.
- Each input row produces one output row, even if its id is null or duplicated. Empty input
  produces empty output.
- Other input columns are ignored or passed through unchanged, regardless of their names.

Nothing else in the library depends on this package.
"""
