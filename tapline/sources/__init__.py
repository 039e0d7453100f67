"""Readers for the lake's inputs: page responses, landed lines, live APIs."""

from tapline.sources.tables import SourceTables

__all__ = ["SourceTables"]
