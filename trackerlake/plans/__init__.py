"""Batch jobs that combine operators with storage and are safe to restart."""
