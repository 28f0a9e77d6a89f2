"""Readers for the two JSON feeds, from files or from a column of file bodies.

A position file is an array of reports. A schedule file is an object whose ``data`` array holds
flight records. Unknown keys are ignored, and missing or mistyped fields become null, except that
string fields accept any value as a string. Each file is read as a single body and uses the same
decoder as an archived body, so both always produce the same rows.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    equal_null,
    forall,
    from_json,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    regexp_replace,
    rlike,
    struct,
    transform,
    when,
    zip_with,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import ArrayType, StructType

from skyledger.functions.arrays import bind_once
from skyledger.functions.times import from_epoch_seconds
from skyledger.schemas import POSITION_JSON, schedule_envelope_schema

# Spark accepts these two non-standard JSON extensions by default.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
STRING_PREFIX = "s"
# By default, a file stream ignores files more than a week older than the newest one.
UNLIMITED_FILE_AGE = "365000d"

_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_STATUS_UPDATES_FIELD = "statusDetails"


def read_positions(
    spark: SparkSession, path: str, mode: str = "PERMISSIVE", **options: str
) -> DataFrame:
    """Read one row per report from the JSON files at or under ``path``; a malformed file yields one all-null row.

    ``mode="FAILFAST"`` raises on the first bad value instead. ``multiLine="false"`` reads JSON Lines,
    and other ``options``, such as ``pathGlobFilter``, are passed to Spark's file reader.
    """
    return decode_positions(_read_file_bodies(spark.read, path, **options), mode)


def stream_positions(
    spark: SparkSession, path: str, mode: str = "PERMISSIVE", **options: str
) -> DataFrame:
    """Stream the files that land at ``path``, regardless of age, decoding them as ``read_positions`` does."""
    return decode_positions(
        _read_file_bodies(
            spark.readStream, path, **{"maxFileAge": UNLIMITED_FILE_AGE, **options}
        ),
        mode,
    )


def read_schedule(
    spark: SparkSession,
    path: str,
    fields: Iterable[str] | None = None,
    mode: str = "PERMISSIVE",
    **options: str,
) -> DataFrame:
    """Read one row per flight record from the JSON files at or under ``path``; a malformed file yields no rows.

    ``fields`` lists the dotted paths to parse (default: all). See ``read_positions`` for ``mode`` and ``options``.
    """
    return _read_file_bodies(spark.read, path, **options).select(
        inline(parse_schedule_records(fields, mode))
    )


def is_blank(column: str = "body") -> Column:
    """Check whether ``column`` is null, empty, or contains only spaces, tabs and line breaks."""
    return isnull(column) | rlike(column, lit(r"\A[ \t\r\n]*+\z"))


def prefix_json_strings(json_text: Column | str) -> Column:
    """Prepend ``STRING_PREFIX`` to every string in a JSON document, including keys.

    Spark parses both ``"12"`` and ``12`` to the same string value. The prefix distinguishes them.
    """
    return regexp_replace(json_text, _JSON_STRING_PATTERN, f'"{STRING_PREFIX}$1"')


def decode_raw_positions(files_df: DataFrame, mode: str = "PERMISSIVE") -> DataFrame:
    """Parse ``body`` into one row per report, keeping ``file_id`` if present and ``LastUpdate`` in epoch seconds.

    A blank body yields no rows. Any other body that is not an object or an array of objects yields
    one all-null row.
    """

    def reports_or_null_row(reports: Column) -> Column:
        return when(forall(reports, isnotnull), reports).otherwise(
            array(lit(None).cast(POSITION_JSON))
        )

    reports = bind_once(
        from_json(
            "body", ArrayType(POSITION_JSON), {**STRICT_JSON_OPTIONS, "mode": mode}
        ),
        reports_or_null_row,
    )
    return files_df.filter(~is_blank()).select(
        *({"file_id"} & set(files_df.columns)), inline(reports)
    )


def decode_positions(files_df: DataFrame, mode: str = "PERMISSIVE") -> DataFrame:
    """Parse ``body`` into one row per report with ``LastUpdate`` as a timestamp, keeping ``file_id`` if present."""
    return decode_raw_positions(files_df, mode).withColumn(
        "LastUpdate", from_epoch_seconds("LastUpdate")
    )


def parse_schedule_records(
    fields: Iterable[str] | None = None, mode: str = "PERMISSIVE"
) -> Column:
    """Parse ``body`` into an array of flight records, or null if it is not an object with a ``data`` array.

    Non-object records and status updates become null. Spark would discard the entire enclosing array,
    so affected bodies are parsed again, element by element.
    """
    envelope_schema = schedule_envelope_schema(fields)
    record_schema = envelope_schema["data"].dataType.elementType

    def reparse_if_corrupt(parsed: Column) -> Column:
        is_intact = parsed["data"].isNotNull()
        if _STATUS_UPDATES_FIELD in record_schema.names:
            raw = from_json(
                "body",
                f"data array<struct<{_STATUS_UPDATES_FIELD}: array<string>>>",
                STRICT_JSON_OPTIONS,
            )
            update_counts = [
                transform(envelope["data"][_STATUS_UPDATES_FIELD], array_size)
                for envelope in (parsed, raw)
            ]
            is_intact &= equal_null(*update_counts)
        return when(parsed["flawed"].isNull() | is_intact, parsed["data"]).otherwise(
            _parse_records_individually(record_schema)
        )

    options = {
        **STRICT_JSON_OPTIONS,
        "mode": mode,
        "columnNameOfCorruptRecord": "flawed",
    }
    return bind_once(
        from_json(
            "body", StructType([*envelope_schema]).add("flawed", "string"), options
        ),
        reparse_if_corrupt,
    )


def decode_schedule(
    files_df: DataFrame, fields: Iterable[str] | None = None
) -> DataFrame:
    """Parse ``body`` into one row per flight record, with ``file_id`` and its array position as ``record_index``."""
    records = posexplode(parse_schedule_records(fields)).alias("record_index", "record")
    return files_df.select("file_id", records).select(
        "file_id", "record_index", "record.*"
    )


def _parse_records_individually(record_schema: StructType) -> Column:
    schema_without_updates = StructType(
        [field for field in record_schema if field.name != _STATUS_UPDATES_FIELD]
    )

    def parse_record(record_json: Column) -> Column:
        def extract_field(parsed: Column, name: str) -> Column:
            if name != _STATUS_UPDATES_FIELD:
                return parsed[name]
            update_schema = record_schema[name].dataType.elementType
            return transform(
                _extract_json_objects(record_json, name),
                lambda element: from_json(element, update_schema, STRICT_JSON_OPTIONS),
            )

        return bind_once(
            from_json(record_json, schema_without_updates, STRICT_JSON_OPTIONS),
            lambda parsed: when(
                record_json.isNotNull(),
                struct(
                    *[extract_field(parsed, n).alias(n) for n in record_schema.names]
                ),
            ),
        )

    return transform(_extract_json_objects(col("body"), "data"), parse_record)


def _extract_json_objects(json_text: Column, key: str) -> Column:
    """Extract the elements of the array under ``key`` as JSON strings, with null for non-object elements."""

    def parse_array(source: Column, name: str) -> Column:
        return from_json(source, f"{name} array<string>", STRICT_JSON_OPTIONS)[name]

    return zip_with(
        parse_array(json_text, key),
        parse_array(prefix_json_strings(json_text), STRING_PREFIX + key),
        lambda element, prefixed: when(prefixed.startswith("{"), element),
    )


def _read_file_bodies(
    reader: DataFrameReader | DataStreamReader, path: str, **options: str
) -> DataFrame:
    options = {
        "wholetext": options.pop("multiLine", "true"),
        "recursiveFileLookup": "true",
        **options,
    }
    return reader.load(path, "text", **options).toDF("body")
