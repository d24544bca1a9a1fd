"""Readers and writers: Parquet tables, CSV deliveries, published results and keyed tables."""
