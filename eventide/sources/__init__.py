"""Readers for the library's inputs."""

from eventide.sources.tables import read_table

__all__ = ["read_table"]
