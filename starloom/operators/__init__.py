"""Reusable DataFrame operators, independent of the music schema."""
