"""Test data builders and reference implementations of the jobs."""
