"""Operators that turn a web crawl into training data for language models.

Documents are DataFrames with an integer ``doc_id`` and a ``text``; pages have ``page_id``, ``url`` and ``html``.
Operators select only the columns they need, so extra columns never collide with internal ones. Reports omit extra
columns, and the ``drop_*`` filters pass them through unchanged. Null text is treated as empty, and empty input
produces an empty result with the usual schema.
"""
