"""Source tables: declared schemas, readers, schema checks and catalog writes."""

from finlytics.sources.tables import (
    SOURCE_SCHEMAS,
    SchemaMismatch,
    check_schema,
    read_source,
    source_path,
)
from finlytics.sources.catalog import merge_by_key, publish

__all__ = [
    "SOURCE_SCHEMAS",
    "SchemaMismatch",
    "check_schema",
    "merge_by_key",
    "publish",
    "read_source",
    "source_path",
]
