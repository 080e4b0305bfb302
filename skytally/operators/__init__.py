"""Reusable DataFrame transformations that the analyses and jobs are built from."""
