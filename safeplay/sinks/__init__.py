"""Writers for staged and published tables."""

from safeplay.sinks.files import (
    json_lines,
    read_csv,
    read_large_csv,
    write_csv,
    write_json_lines,
    write_parquet,
)

__all__ = ["json_lines", "read_csv", "read_large_csv", "write_csv", "write_json_lines", "write_parquet"]
