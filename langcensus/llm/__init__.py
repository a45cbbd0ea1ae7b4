"""Operators that turn a web corpus into training data for language models.

The rest of the library does not depend on this subpackage. Column names prefixed with ``_llm_`` are
reserved for internal use.
"""
