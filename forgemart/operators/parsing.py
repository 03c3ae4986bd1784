"""Parse JSON lines into raw events and assign a rejection reason to invalid lines.

``parse_event_line`` defines the parsing rules. Nearly all lines are well formed and take a JVM fast
path instead, which is used only when it is guaranteed to produce the same values.
"""

from __future__ import annotations

import operator
from functools import cache, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    btrim,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    make_valid_utf8,
    octet_length,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from forgemart.functions.binding import let
from forgemart.functions.documents import (
    with_columns_evaluated_once,
    parse_json_fields,
    parse_json_documents,
)
from forgemart.functions.event_lines import BLANK, parse_event_line
from forgemart.schemas import RAW_EVENTS, REJECTED_LINES

_EVENT_COLUMNS = (
    "id string, event_type string, actor_id bigint, actor_login string, repo_name string, "
    "created_at timestamp_ntz, payload string, defaulted boolean, nuls_removed bigint, "
    "reason string"
)
_FAST_PATH_SCHEMA = (
    "id string, type string, actor struct<id: bigint, login: string>, repo struct<name: string>, "
    "created_at string, payload string"
)
_FAST_PATH_TIMESTAMP_PATTERN = (
    r"\A[12]\d{3}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-](0\d|1[0-4]):[0-5]\d)?\z"
)
# Matches the start of a non-string JSON value that Spark may have re-serialized as a string.
_REWRITTEN_VALUE_PATTERN = r"\A([\[{]|-?\d+\.\d|-?Infinity|\"|0\z)"
# Spark parses decimals as doubles, which preserve this many digits barring overflow or underflow.
_EXACT_DIGITS = "15"
_LOSSY_NUMBER_MARKERS = ('Infinity"', "E-3", "0.0,", "0.0]", "0.0}")
# Markers of a string that could be mistaken for an object, a NUL, or an unpaired surrogate.
_UNSAFE_STRING_MARKERS = ('"{', r"\u007", r"\u0000", r"\ud", r"\uD")

# All Unicode whitespace characters; the highest is U+3000.
_WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` and add the event columns and a ``reason`` to every line.

    ``reason`` is null for a valid line and ``blank`` for a whitespace-only line. Otherwise it is
    the first validation failure: ``not_object``, ``bad_id``, ``bad_type``, ``bad_actor``,
    ``bad_repo``, ``bad_time`` or ``nul_character``. The only size limit is stack depth: a line
    nested several thousand levels deep is rejected as ``too_deep``.

    The payload is preserved, except that NUL characters are stripped from its strings
    (``nuls_removed``) and an empty payload defaults to ``{}`` (``defaulted``).
    """
    schema = StructType.fromDDL(_EVENT_COLUMNS)
    arrow_type = to_arrow_type(schema)

    @arrow_udf(schema)
    def parse_slow_path(texts: pa.Array) -> pa.Array:
        events = [
            None if text is None else parse_event_line(text)
            for text in texts.to_pylist()
        ]
        return pa.array(events, arrow_type)

    trimmed = lines.withColumn("_text", coalesce(_trimmed_line(), lit("")))
    parsed = with_columns_evaluated_once(
        trimmed, _usual=_parse_event_fast_path("_text")
    )
    fallback = parse_slow_path(when(isnull("_usual"), make_valid_utf8("_text")))
    parsed = with_columns_evaluated_once(parsed, _event=coalesce("_usual", fallback))
    return parsed.select(*lines.columns, "_event.*")


def is_accepted() -> Column:
    """Return a predicate matching lines classified as valid."""
    return col("reason").isNull()


def is_rejected() -> Column:
    """Return a predicate matching non-blank lines classified as invalid."""
    return col("reason") != BLANK


def accepted_events(classified: DataFrame) -> DataFrame:
    """Return valid lines as raw events with their ``line_id``, without deduplicating ids."""
    return classified.where(is_accepted()).select("line_id", *RAW_EVENTS.column_names)


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Return rejected lines with their original text and rejection reason."""
    return classified.where(is_rejected()).select(*REJECTED_LINES.column_names)


def compact_for_storage(classified: DataFrame) -> DataFrame:
    """Halve the size of classified lines by keeping either the payload or the raw text."""
    return classified.drop("actor_id", "defaulted", "nuls_removed").withColumns(
        {
            "payload": when(is_accepted(), col("payload")),
            "line_text": when(is_rejected(), col("line_text")),
        }
    )


def line_counts_by_file(classified: DataFrame) -> DataFrame:
    """Count accepted, skipped and blank lines and distinct accepted ids per file."""
    return classified.groupBy("source_file").agg(
        count_if(is_accepted()).alias("row_count"),
        count_if(is_rejected()).alias("skipped_count"),
        count_if(col("reason") == BLANK).alias("blank_count"),
        count_distinct(when(is_accepted(), col("id"))).alias("distinct_ids"),
    )


def file_summaries(lines: DataFrame) -> DataFrame:
    """Report whether each file is ``readable`` and, if so, its non-blank line and byte counts."""
    has_content = _trimmed_line() != ""
    is_readable = count("error") == 0
    line_bytes = when(has_content, octet_length("line_text")).otherwise(0)
    return lines.groupBy(col("source_file").alias("filename")).agg(
        is_readable.alias("readable"),
        when(is_readable, count_if(has_content)).alias("line_count"),
        when(is_readable, F.sum(line_bytes)).alias("line_bytes"),
    )


def scrub_report(classified: DataFrame) -> DataFrame:
    """Report how accepted payloads were cleaned, with the first commit message as a spot check."""
    accepted, payload = parse_json_documents(classified.where(is_accepted()), "payload")
    return accepted.select(
        "line_id",
        "defaulted",
        "nuls_removed",
        payload.string("commits[0].message").alias("first_message"),
        "payload",
    )


def _trimmed_line() -> Column:
    line = col("line_text")
    is_trimmed = line.startswith("{") & line.endswith("}")
    return when(is_trimmed, line).otherwise(btrim(line, lit(_WHITESPACE)))


@cache
def _parse_event_fast_path(text_column: str) -> Column:
    """Parse a line into the ``parse_event_line`` fields, or null if it needs the slow path."""
    text = col(text_column)
    parsed = parse_json_fields(text, _FAST_PATH_SCHEMA, maxNumLen=_EXACT_DIGITS)
    return let(
        parsed,
        lambda fields: when(
            _is_fast_path_safe(text, fields), _build_event_struct(fields)
        ),
    )


def _build_event_struct(fields: Column) -> Column:
    return struct(
        fields["id"].alias("id"),
        fields["type"].alias("event_type"),
        fields["actor"]["id"].alias("actor_id"),
        fields["actor"]["login"].alias("actor_login"),
        fields["repo"]["name"].alias("repo_name"),
        fields["created_at"].try_cast("timestamp_ntz").alias("created_at"),
        fields["payload"].alias("payload"),
        lit(False).alias("defaulted"),
        lit(0).cast("bigint").alias("nuls_removed"),
        lit(None).cast("string").alias("reason"),
    )


def _is_fast_path_safe(text: Column, fields: Column) -> Column:
    """Check that a line is valid and that Spark parsed it exactly as ``parse_event_line`` would.

    Spark's parser doesn't expose JSON types, so they are inferred from the text: the id must be
    all digits, the event type must start with an uppercase letter, and the payload must start with
    a brace while no JSON string does.
    """
    name_fields = fields["type"], fields["actor"]["login"], fields["repo"]["name"]
    unsafe_conditions = [
        *(text.contains(marker) for marker in _UNSAFE_STRING_MARKERS),
        *(fields["payload"].contains(marker) for marker in _LOSSY_NUMBER_MARKERS),
        *(field.rlike(_REWRITTEN_VALUE_PATTERN) for field in name_fields),
    ]
    return (
        fields["id"].rlike(r"\A[1-9]\d*\z")
        & F.ascii(fields["type"]).between(ord("A"), ord("Z"))
        & fields["created_at"].rlike(_FAST_PATH_TIMESTAMP_PATTERN)
        & fields["created_at"].try_cast("timestamp_ntz").isNotNull()
        & fields["payload"].startswith("{")
        & ~reduce(operator.or_, unsafe_conditions)
    )
