"""Operators that prepare a text corpus for language-model training.

Each module works on a table of documents (``doc_id``, ``text`` and any other
columns) and can be used alone; ``queries`` applies them to the tables of a data
folder.
"""
