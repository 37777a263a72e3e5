"""Preparing text corpora for language-model training.

Every module holds one operator on DataFrames of documents (``doc_id``, ``text``,
``lang``, ``source``, ...), vectors or web pages. Their Python parts run in Arrow
batches inside Spark tasks, so the package must be installed on the executors.
``queries`` applies each operator to the tables of one folder.
"""
