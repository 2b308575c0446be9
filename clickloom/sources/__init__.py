"""Declared schemas for the tracker's raw exports, and readers that map their columns to business names."""

from clickloom.sources.exports import Exports
from clickloom.sources.schemas import SchemaMismatch, Source

__all__ = ["Exports", "SchemaMismatch", "Source"]
