"""Preparing text corpora for language-model training.

Each module holds one operation on a table of documents (``doc_id``, ``text``, ``lang``, ``source``)
or of web pages (``page_id``, ``url``); ``jobs`` applies them to the tables of a folder.
"""
