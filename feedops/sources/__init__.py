"""Readers for the input formats, and the warehouse that jobs write to."""
