"""Readers that use explicit schemas rather than schema inference."""
