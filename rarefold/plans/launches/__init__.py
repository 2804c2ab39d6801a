"""Ingest launch data from stored API responses and web pages."""
