"""Flattened tables and trends built from fuel-economy documents."""
