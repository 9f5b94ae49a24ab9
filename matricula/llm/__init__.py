"""Operators that turn a raw text corpus into training data for language models.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column, plus
``lang`` and ``source`` where required. Each reads only the columns it needs, so extra columns may
have any name. Reports define their own output schema; filters preserve the input schema.
"""
