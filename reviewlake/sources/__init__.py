"""Readers for stored tables and landed files."""
