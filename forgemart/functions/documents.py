"""Strict JSON parsing built on Spark's VARIANT type.

By default, Spark's JSON functions accept single quotes and trailing content, return partial results
for malformed documents and can't distinguish a missing field from a null one. This module parses
each input once, returns no fields for invalid JSON, and keeps the last value of a duplicate key.
"""

from __future__ import annotations

import operator
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    concat,
    expr,
    from_json,
    inline,
    lit,
    lower,
    octet_length,
    regexp_replace,
    schema_of_variant,
    struct,
    substring,
    to_json,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)

from forgemart.functions.binding import let

# Maps the first three letters of a ``schema_of_variant`` result to its JSON type.
_JSON_TYPE_BY_SQL_TYPE = """map(
    'STR', 'string', 'OBJ', 'object', 'ARR', 'array', 'BOO', 'boolean', 'VOI', 'null',
    'BIG', 'number', 'DEC', 'number', 'DOU', 'number'
)"""

# Spark's parsers stop after the first value. To detect trailing content, the input is parsed as
# the first element of an array whose second element must be an object with this sentinel key.
_SENTINEL_KEY = f"_{uuid.uuid4().hex[:16]}"
_NO_LIMIT = str(2**31 - 1)
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
    "maxStringLen": _NO_LIMIT,
    "maxNumLen": _NO_LIMIT,
    "maxNestingDepth": _NO_LIMIT,
}
# A VARIANT is built recursively, so the stack size limits the nesting depth.
MAX_DOCUMENT_DEPTH = 2_000
# The parser's 50,000-character key limit is not configurable, so longer keys are truncated.
_LONG_KEY_BYTES = 50_000
_STRING_REST = r'(?:[^"\\]++|\\.)*+'
_LONG_KEY_OR_STRING = (
    rf'("(?:[^"\\]|\\u....|\\[^u]){{200}}){_STRING_REST}("\s*+:)|("{_STRING_REST}")'
)

# Accepted string representations of booleans, in lowercase.
TRUE_STRINGS = ("t", "tr", "tru", "true", "y", "ye", "yes", "on", "1")
FALSE_STRINGS = ("f", "fa", "fal", "fals", "false", "n", "no", "of", "off", "0")


@dataclass(frozen=True)
class JsonDocument:
    """A parsed JSON value. Paths look like ``pull_request.merged`` or ``commits[0].sha``.

    An empty path refers to the root value.
    """

    variant: Column
    root: str = "$"

    def get(self, path: str, data_type: str) -> Column:
        """Return the value at ``path`` as ``data_type``, or null if missing or the cast fails."""
        return try_variant_get(
            self.variant, f"{self.root}.{path}" if path else self.root, data_type
        )

    def text(self, path: str = "") -> Column:
        """Return strings decoded and other values as JSON text, or null if missing or null."""
        return self.get(path, "string")

    def json(self, path: str = "") -> Column:
        """Return the value as compact JSON text, or null if missing."""
        return to_json(self.get(path, "variant"))

    def string(self, path: str = "") -> Column:
        """Return the value if it is a string, otherwise null."""
        return when(self._sql_type(path) == "STRING", self.text(path))

    def integer(self, path: str = "") -> Column:
        """Return the value if it is an unquoted integer, otherwise null."""
        return when(self._sql_type(path) == "BIGINT", self.get(path, "bigint"))

    def boolean(self, path: str = "") -> Column:
        """Return a quoted or unquoted ``true`` or ``false`` as a boolean, otherwise null."""
        return as_boolean(self.text(path))

    def kind(self, path: str = "") -> Column:
        """Return the type name (object, array, string, number, boolean, null); null if missing."""
        return try_element_at(
            expr(_JSON_TYPE_BY_SQL_TYPE), substring(self._sql_type(path), 1, 3)
        )

    def _sql_type(self, path: str) -> Column:
        return schema_of_variant(self.get(path, "variant"))


def parse_json_documents(
    df: DataFrame, text: Column | str
) -> tuple[DataFrame, JsonDocument]:
    """Parse JSON text into a new column. Return the DataFrame and an accessor for that column."""
    allow_duplicate_keys(df.sparkSession)
    parsed = df.withColumn("_document", _parse_wrapped_variant(text))
    parsed = parsed.withColumn("_document", _validate_sentinel(col("_document")))
    return parsed, JsonDocument(col("_document"), "$[0]")


def parse_json_document(text: Column) -> JsonDocument:
    """Like ``parse_json_documents``, for reading one value. Call ``allow_duplicate_keys`` first."""
    return JsonDocument(let(_parse_wrapped_variant(text), _validate_sentinel), "$[0]")


def parse_json_fields(text: Column, fields: str, **options: str) -> Column:
    """Parse JSON into a struct of ``fields`` (DDL); null unless it is a single matching object.

    Several times faster than a VARIANT, and only key length is limited (see ``truncate_long_keys``).
    However, a ``string`` field accepts any value as JSON text, and missing fields are read as null.
    """

    def unwrap_if_valid(parsed: Column) -> Column:
        values = parsed[_SENTINEL_KEY]
        return when(
            parsed["damage"].isNull() & F.get(values, 1)[_SENTINEL_KEY],
            F.get(values, 0),
        )

    schema = f"{_SENTINEL_KEY} array<struct<{fields}, {_SENTINEL_KEY} boolean>>, damage string"
    return let(
        from_json(_wrap_with_sentinel(text), schema, _STRICT_JSON | options),
        unwrap_if_valid,
    )


def truncate_long_keys(text: Column | str) -> Column:
    """Truncate long keys if the JSON text is large enough for one to exceed the parser's limit."""
    text = col(text) if isinstance(text, str) else text
    truncated = regexp_replace(text, _LONG_KEY_OR_STRING, "$1$2$3")
    return when(octet_length(text) > _LONG_KEY_BYTES, truncated).otherwise(text)


def prefilter_by_keys(text: Column, *keys: str) -> Column:
    """Return ``text``, or null if a substring check rules out all of the ASCII ``keys``.

    A key either appears literally or contains a Unicode escape, so both are checked.
    """
    conditions = [
        text.contains(marker) for marker in (*(f'{key}"' for key in keys), r"\u00")
    ]
    return when(reduce(operator.or_, conditions), text)


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns without letting downstream filters re-evaluate them.

    Catalyst inlines a projected column's expression into each filter that references it, but
    does not inline generator output. Filters on other columns are still pushed down to the scan.
    """
    record = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(record)))


def as_boolean(text: Column) -> Column:
    """Convert the strings ``true`` and ``false`` to booleans, and anything else to null."""
    return when(text == "true", True).when(text == "false", False)


def spelled_boolean(text: Column) -> Column:
    """Parse common boolean strings, ignoring case and surrounding whitespace; otherwise null."""
    normalized = lower(btrim(text, lit(" \t\n\v\f\r")))
    return when(normalized.isin(*TRUE_STRINGS), True).when(
        normalized.isin(*FALSE_STRINGS), False
    )


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Configure the session to keep the last duplicate JSON key instead of rejecting the input."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _wrap_with_sentinel(text: Column | str) -> Column:
    return concat(
        lit(f'{{"{_SENTINEL_KEY}":['), text, lit(f',{{"{_SENTINEL_KEY}":true}}]}}')
    )


def _parse_wrapped_variant(text: Column | str) -> Column:
    """Parse with the fast parser, falling back to one without its size limits on failure.

    The VARIANT limits still apply: ``MAX_DOCUMENT_DEPTH`` levels and 128 MiB.
    """
    fast_path = try_parse_json(
        concat(lit("["), text, lit(f',{{"{_SENTINEL_KEY}":true}}]'))
    )
    options = _STRICT_JSON | {"maxNestingDepth": str(MAX_DOCUMENT_DEPTH)}
    fallback = from_json(
        _wrap_with_sentinel(truncate_long_keys(text)),
        f"{_SENTINEL_KEY} variant",
        options,
    )
    return coalesce(fast_path, fallback[_SENTINEL_KEY])


def _validate_sentinel(sealed: Column) -> Column:
    return when(
        try_variant_get(sealed, f"$[1].{_SENTINEL_KEY}", "variant").isNotNull(), sealed
    )
