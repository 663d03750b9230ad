"""Acceptance checks to run after a load."""
