"""Structured Streaming jobs over visits, spend exports, leads and the CRM feed."""
