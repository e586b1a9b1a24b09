"""Readers for files, archived lines, relational tables, named datasets and in-memory rows."""
