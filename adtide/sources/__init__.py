"""Readers for the landed tables and the paged API responses."""
