"""Operators for preparing language-model training data.

Each module holds one operator with a general interface; ``queries`` applies them to
whole tables.  Row-by-row operators are Column functions, so rows keep all their other
columns; operators on groups of rows return tables keyed by the caller's id column.
"""
