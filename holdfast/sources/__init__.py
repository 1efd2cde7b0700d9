"""Readers and writers for source tables, settings, CSV exports, stored tables and models."""
