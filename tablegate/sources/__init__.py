"""Scans, literal relations, typed table writes, catalogs and versioned tables."""
