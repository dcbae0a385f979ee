"""Column expressions shared by the jobs: strict text parsing, run-name labels,
listing timestamps and byte conversions. Every function takes and returns
Columns, so it runs inside whole-stage codegen on the executors."""

from skewkit.functions.parsing import (
    INTEGER_PATTERN,
    assert_all,
    csv_field,
    integer_field,
    strict_long,
    strip_trailing_empty_fields,
)
from skewkit.functions.labels import (
    RUN_NAME_PATTERN,
    format_run_name,
    parse_run_name,
    size_num,
    size_tag,
)
from skewkit.functions.times import (
    NO_END_TEXT,
    duration_sec,
    parse_gmt_time,
    parse_end_time,
)
from skewkit.functions.units import BYTES_PER_MIB, bytes_to_mib

__all__ = [
    "BYTES_PER_MIB",
    "INTEGER_PATTERN",
    "NO_END_TEXT",
    "RUN_NAME_PATTERN",
    "assert_all",
    "bytes_to_mib",
    "csv_field",
    "duration_sec",
    "format_run_name",
    "integer_field",
    "parse_end_time",
    "parse_gmt_time",
    "parse_run_name",
    "size_num",
    "size_tag",
    "strict_long",
    "strip_trailing_empty_fields",
]
