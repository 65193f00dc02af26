"""Sources and sinks: declared schemas, table scans, published tables."""

from cohortmap.sources.schemas import REPORT, SOURCE_KEYS, SOURCE_SCHEMAS
from cohortmap.sources.tables import (
    Sources,
    area_hierarchy,
    inline_lookup,
    load_sources,
    load_table,
    scan_table,
    table_path,
)
from cohortmap.sources.workdir import new_run_dir, shared_dir

__all__ = [
    "REPORT", "SOURCE_KEYS", "SOURCE_SCHEMAS", "Sources", "area_hierarchy",
    "inline_lookup", "load_sources", "load_table", "new_run_dir",
    "scan_table", "shared_dir", "table_path",
]
