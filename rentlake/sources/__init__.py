"""Readers for the raw area: relational extracts, contract documents,
contract messages and operational databases."""

from rentlake.sources.tables import LandedTables, RawTables, conform, read_table
from rentlake.sources.documents import read_documents
from rentlake.sources.jdbc import extract_table

__all__ = ["LandedTables", "RawTables", "conform", "extract_table", "read_documents",
           "read_table"]
