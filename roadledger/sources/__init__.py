"""Data sources: HTTP requests, landed responses, archived records and exported files."""
