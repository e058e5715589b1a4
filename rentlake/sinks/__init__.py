"""Writers for the lake layers and the shared scratch area."""

from rentlake.sinks.files import (
    append_new_rows, compact, parquet_format, read_history, write_snapshot, write_table)
from rentlake.sinks.scratch import cut_lineage, path_exists, scratch_dir

__all__ = ["append_new_rows", "compact", "cut_lineage", "parquet_format", "path_exists", "read_history",
           "scratch_dir", "write_snapshot", "write_table"]
