"""Readers and writers for file trees, archives, tables, models and saved runs."""
