"""Readers for delivered files and archives, and table storage."""
