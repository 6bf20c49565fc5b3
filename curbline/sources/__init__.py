"""Readers and writers for CSV deliveries, Parquet tables, GeoJSON zones and lookup tables."""
