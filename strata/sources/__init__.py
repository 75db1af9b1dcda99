"""Schemas, the typed extract reader and the table store."""
