"""Test suite for wardlight."""
