"""Continuous ingest of export files as they land."""
