"""Operators that turn a web crawl into training data for language models.

Each operator documents its required columns, such as `doc_id` and `text`, and ignores any others.
Nothing else in the library imports this package.
"""
