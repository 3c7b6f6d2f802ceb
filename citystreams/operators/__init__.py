"""Joins, lookups and window aggregates over typed readings."""
