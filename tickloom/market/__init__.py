"""Transformations of ticks, bars and anomalies. This package does not read or write tables."""
