"""Data sources: the three feeds, their explicit schemas and the bronze zone readers."""
