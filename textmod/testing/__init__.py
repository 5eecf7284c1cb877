"""Helpers for checking jobs against an independent SQL statement of what they return."""
