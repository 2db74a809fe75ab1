"""Data sources: input tables and change feeds."""
