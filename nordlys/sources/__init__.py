"""Readers and writers for landed tables and job outputs."""

from nordlys.sources.io import (
    compact_checkpoints,
    done_partitions,
    kept_table,
    publish,
    read_csv_parts,
    read_market_archive,
    read_payloads,
    read_table,
    spread_for_parsing,
    table_exists,
    write_counted,
    write_csv,
    write_monthly_csv,
    write_parquet,
    write_partitioned_checkpoints,
    write_ranges,
)
from nordlys.sources.partitions import merge_partitions, replace_partitions, write_partitions

__all__ = [
    "compact_checkpoints", "done_partitions", "kept_table", "merge_partitions", "publish",
    "read_csv_parts",
    "read_market_archive", "read_payloads", "read_table", "replace_partitions", "spread_for_parsing", "table_exists",
    "write_counted", "write_csv", "write_monthly_csv", "write_parquet", "write_partitioned_checkpoints", "write_partitions",
    "write_ranges",
]
