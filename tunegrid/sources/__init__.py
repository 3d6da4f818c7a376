"""Readers: the service's tables, canonical page walks, landed documents, live pages."""
