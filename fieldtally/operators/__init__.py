"""Reusable DataFrame transformations for building reports."""
