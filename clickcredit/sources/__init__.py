"""Readers and writers: fixed-schema scans, CSV export, ingestion into clean tables."""
