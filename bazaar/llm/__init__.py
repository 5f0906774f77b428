"""Preparing text corpora for language-model training.

Every module holds one operator over a table of documents (``doc_id``,
``text``, ``source``) or web pages; :mod:`bazaar.llm.queries` applies each to a
folder of tables.
"""
