"""Millpond maintains up-to-date, flattened, location-enriched tables from change feeds."""
