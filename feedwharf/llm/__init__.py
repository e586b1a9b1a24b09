"""Prepare text corpora for LLM training: filter, deduplicate, redact, mix and pack.

Each module implements one DataFrame operator, ``queries`` applies them to the tables in a data
directory, and ``common`` holds shared utilities. Nothing else in the library imports this package.

Operators follow two conventions. Reporting operators return only the id and their output columns,
which avoids name collisions with other input columns. Operators that filter or rewrite rows
preserve the input columns.
"""
