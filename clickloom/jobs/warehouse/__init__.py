"""Warehouse jobs: file ingestion and order reports."""
