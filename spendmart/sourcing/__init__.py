"""Supplier base analysis: product coverage, duplicate detection and supplier consolidation."""
