"""Operators that prepare a text corpus for training language models.

Each module holds one operator over a table of documents (``doc_id``, ``text``
and any further columns) as a plain ``DataFrame -> DataFrame`` function;
``jobs`` applies them to whole tables.
"""
