"""Fuel stations: cleaning, data quality, changes between pulls, locations and connector trends."""
