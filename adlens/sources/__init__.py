"""Source scans, declared schemas and versioned publishing of result tables."""

from . import readers, schemas
from .readers import Sources, read_table

__all__ = ["readers", "schemas", "Sources", "read_table"]
