"""Schemas, readers and the tables that the jobs maintain."""
