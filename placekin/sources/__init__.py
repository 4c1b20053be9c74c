"""Readers for the archive's tables and for raw delimited files."""
