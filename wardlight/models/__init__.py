"""Appointment no-show prediction models."""
