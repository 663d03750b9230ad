"""Scalar expressions for JSON, event payloads and timestamps."""
