"""Readers of delivered files and stored tables, and writers of results."""
