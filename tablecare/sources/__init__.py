"""Readers for catalog snapshots, collected statistics and Parquet footers."""
