"""Typed readers and writers for the fleet tables."""
