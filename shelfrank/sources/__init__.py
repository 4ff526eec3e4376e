"""Schemas, readers and writers. Locations can be any path or URI supported by Hadoop."""
