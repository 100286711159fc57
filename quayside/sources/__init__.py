"""Sources and sinks: declared schemas, readers and table storage."""

from quayside.sources.readers import (
    Tables,
    scan_jsonl,
    scan_positions,
    scan_reference_csv,
    scan_table,
    table_path,
)
from quayside.sources.schemas import SOURCE_SCHEMAS

__all__ = [
    "SOURCE_SCHEMAS",
    "Tables",
    "scan_jsonl",
    "scan_positions",
    "scan_reference_csv",
    "scan_table",
    "table_path",
]
