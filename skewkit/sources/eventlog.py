"""Spark event logs: one JSON event per line, parsed with an explicit schema.

An application's log lives in a folder ``.../eventlog_v2_<app id>/`` and may
be split over several files; task-end events carry no application id, so the
id is taken from the folder name. Logs of crashed applications may end in a
cut-off line. A line counts as valid when it is exactly one JSON object
(blanks around it allowed); other lines are kept aside, never guessed at.

Only the fields the metric jobs use are in the schema, so the parser skips the
long stage details and everything else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_CORRUPT = "_corrupt_line"


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype) for name, dtype in fields])


STAGE_INFO = _struct(
    ("Stage ID", T.IntegerType()),
    ("Stage Attempt ID", T.IntegerType()),
    ("Stage Name", T.StringType()),
    ("Number of Tasks", T.IntegerType()),
    ("Submission Time", T.LongType()),
    ("Completion Time", T.LongType()),
)

TASK_INFO = _struct(
    ("Task ID", T.LongType()),
    ("Index", T.IntegerType()),
    ("Attempt", T.IntegerType()),
    ("Launch Time", T.LongType()),
    ("Executor ID", T.StringType()),
    ("Host", T.StringType()),
    ("Finish Time", T.LongType()),
    ("Failed", T.BooleanType()),
)

TASK_METRICS = _struct(
    ("Executor Run Time", T.LongType()),
    ("Memory Bytes Spilled", T.LongType()),
    ("Disk Bytes Spilled", T.LongType()),
    (
        "Shuffle Read Metrics",
        _struct(("Remote Bytes Read", T.LongType()), ("Local Bytes Read", T.LongType())),
    ),
    (
        "Shuffle Write Metrics",
        _struct(("Shuffle Bytes Written", T.LongType()), ("Shuffle Records Written", T.LongType())),
    ),
)

# The fields of the listener events the metric jobs read.
EVENT_SCHEMA = _struct(
    ("Event", T.StringType()),
    ("App Name", T.StringType()),
    ("App ID", T.StringType()),
    ("Timestamp", T.LongType()),
    ("Stage ID", T.IntegerType()),
    ("Stage Attempt ID", T.IntegerType()),
    ("Stage Info", STAGE_INFO),
    ("Task Info", TASK_INFO),
    ("Task Metrics", TASK_METRICS),
    ("Task End Reason", _struct(("Reason", T.StringType()))),
)

_PARSE_SCHEMA = T.StructType(EVENT_SCHEMA.fields + [T.StructField(_CORRUPT, T.StringType())])
# Decides validity where a field's type differs from the event schema.
_ANY_OBJECT = T.StructType([EVENT_SCHEMA["Event"], T.StructField(_CORRUPT, T.StringType())])
_STRICT_JSON = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
_JSON_BLANKS = " \t\r\n"

APPLICATION_START = "SparkListenerApplicationStart"
APPLICATION_END = "SparkListenerApplicationEnd"
STAGE_SUBMITTED = "SparkListenerStageSubmitted"
STAGE_COMPLETED = "SparkListenerStageCompleted"
TASK_END = "SparkListenerTaskEnd"


def app_id_from_path(path: Column) -> Column:
    """The application id: the folder name after ``eventlog_v2_`` in a log file path."""
    return F.regexp_extract(path, r"eventlog_v2_([^/]+)", 1)


_LINE_END = "end of the log line"


def _single_value(text: Column) -> Column:
    """Whether the text holds exactly one JSON value, and not, say, two objects or a closing brace too many.

    The parser stops after the first value. So the text is put into a list before a
    marker, which is the second element only if one whole value precedes it.
    """
    listed = F.concat(F.lit("["), text, F.lit(f',"{_LINE_END}"]'))
    return F.coalesce(F.get(F.from_json(listed, "array<string>"), F.lit(1)) == _LINE_END, F.lit(False))


def parse_events(lines: DataFrame, file: str = "file", line: str = "line") -> DataFrame:
    """Parse log lines: adds ``app_id``, ``valid`` and the struct ``event``.

    ``event`` is null for invalid lines; a field of another type than expected is
    null in it. Every input column is kept.
    """
    text = F.col(line)
    parsed = F.from_json(text, _PARSE_SCHEMA, _STRICT_JSON)
    trimmed = F.trim(text, F.lit(_JSON_BLANKS))
    with_parsed = lines.withColumn("__parsed", parsed)
    # Only lines that the event schema does not fit are parsed again.
    readable = F.when(F.col(f"__parsed.{_CORRUPT}").isNull(), True).otherwise(
        F.from_json(text, _ANY_OBJECT, _STRICT_JSON)[_CORRUPT].isNull()
    )
    valid = (
        readable
        & F.col("__parsed").isNotNull()
        & trimmed.startswith("{")
        & trimmed.endswith("}")
        & _single_value(trimmed)
    )
    return with_parsed.select(
        *lines.columns,
        app_id_from_path(F.col(file)).alias("app_id"),
        F.coalesce(valid, F.lit(False)).alias("valid"),
        F.when(valid, F.col("__parsed").dropFields(_CORRUPT)).alias("event"),
    )


def read_event_log_files(spark: SparkSession, path: str) -> DataFrame:
    """Event-log files under ``path`` as (file, line_no, line) rows; compressed logs are decoded.

    ``line_no`` is the 1-based line number within the file. A file chunk is read
    by one task in order, so row ids inside a chunk are consecutive; lines are
    counted per chunk, the counts become per-file offsets (one small row per
    chunk) and are joined back, so no log is gathered into a single task.
    """
    raw = spark.read.option("recursiveFileLookup", True).text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("__start"),
        F.col("value").alias("line"),
        F.monotonically_increasing_id().alias("__id"),
    )
    chunks = raw.groupBy("file", "__start").agg(
        F.count(F.lit(1)).alias("__n"), F.min("__id").alias("__first")
    )
    before = Window.partitionBy("file").orderBy("__start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = chunks.select(
        "file", "__start", "__first", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset")
    )
    numbered = raw.join(offsets, ["file", "__start"])
    line_no = F.col("__offset") + (F.col("__id") - F.col("__first")) + 1
    return numbered.select("file", line_no.alias("line_no"), "line")
