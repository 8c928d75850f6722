"""Readers for tables, JSON-array files, folder listings, workbooks and
HTTP feeds."""
