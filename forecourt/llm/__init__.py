"""Text corpus preprocessing for language model training. See this package's ``README.md``.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. They read
only their documented columns, so the input may contain extra columns with any name.
"""
