"""Operators that turn web pages and raw documents into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text``; pages have an integer ``page_id``, a
``url`` and ``html``. Operators that add columns overwrite input columns of the same name and leave
all other columns unchanged.
"""
