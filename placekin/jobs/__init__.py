"""Batch jobs that read source files and write results."""
