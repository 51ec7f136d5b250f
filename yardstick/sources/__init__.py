"""Readers and writers: Parquet tables, CSV and JSON exports, report sinks."""

from yardstick.sources.files import scan_lookup_csv, scan_observations_csv, scan_observations_json
from yardstick.sources.sinks import write_report, write_scale_factors, write_table
from yardstick.sources.tables import SCHEMAS, read_table

__all__ = [
    "SCHEMAS",
    "read_table",
    "scan_lookup_csv",
    "scan_observations_csv",
    "scan_observations_json",
    "write_report",
    "write_scale_factors",
    "write_table",
]
