"""Readers for tables, CSV, JSON documents and databases, and writers for job results."""
