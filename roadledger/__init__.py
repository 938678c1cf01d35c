"""Spark jobs that turn three vehicle web feeds into clean tables, count snapshots and trend reports."""

__version__ = "0.1.0"
