"""Preparing language-model training data: deduplicate, filter, tokenize and format text.

Each module holds one operator with a general interface (any DataFrame with an
id and a text column). ``jobs`` applies them to a folder of tables.
"""
