"""Readers for the stored tables and for raw CSV drops."""
