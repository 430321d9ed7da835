"""Readers and writers: input tables, the landing zone, raw tables and stored results."""
