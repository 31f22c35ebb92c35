"""Readers, writers and the validated load of the farm tables."""
