"""Readers and writers for extracts, CSV and JSON files, databases, stored tables and scratch space."""
