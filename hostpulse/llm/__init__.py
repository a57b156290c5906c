"""Operators that turn a raw text corpus into training data for language models.

Documents have an integer ``doc_id`` and a ``text``; web pages have an integer ``page_id``, a ``url`` and ``html``.
Unless an operator documents otherwise, null text is treated as empty, ids may be null or duplicated, other columns are
ignored regardless of name, and an empty table gives an empty result. Operators that decode text treat invalid UTF-8
bytes as U+FFFD. Inputs are scanned more than once, so they must be deterministic.

Nothing else in the library imports this package.
"""
