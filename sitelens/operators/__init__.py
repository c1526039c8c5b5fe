"""Reusable DataFrame operators of the site-analytics library."""
