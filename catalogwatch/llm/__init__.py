"""Text corpus preprocessing for language model training.

The operators take a DataFrame of documents with an integer ``doc_id`` column and a ``text`` column; other columns
are ignored regardless of name. See :mod:`catalogwatch.llm.documents` for how irregular rows are identified and ordered.
No other part of the library depends on this package.
"""
