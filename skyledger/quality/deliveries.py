"""Data quality checks on raw JSON files, before a schema is applied."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    col,
    count,
    count_distinct,
    explode_outer,
    from_json,
    inline,
    lit,
    map_entries,
    octet_length,
    struct,
    substr,
    transform,
    try_parse_json,
    when,
    zeroifnull,
)

from skyledger.schemas import FLIGHT_RECORD, POSITION_REPORT
from skyledger.sources.feeds import (
    STRICT_JSON_OPTIONS,
    STRING_PREFIX,
    is_blank,
    prefix_json_strings,
)
from skyledger.workspace import checkpoint_dataframe

INVALID_VERDICTS = ("empty", "malformed", "wrong_shape")


def validate_files(position_files: DataFrame, schedule_files: DataFrame) -> DataFrame:
    """Return each file with its ``feed``, ``verdict``, ``records`` count, ``body_bytes`` and ``body``.

    Loads silently skip invalid files, so this check surfaces the resulting data loss.
    """
    files = _with_elements(position_files, schedule_files, col("body"), "data")
    verdict = (
        when(col("records") > 0, "ok")
        .when(col("records") == 0, "no_records")
        .when(is_blank(), "empty")
        .when(_starts_with_json(), "wrong_shape")
        .otherwise("malformed")
    )
    return files.select(
        "feed", "file_id", "body", array_size("elements").cast("long").alias("records")
    ).select(
        "feed",
        "file_id",
        verdict.alias("verdict"),
        "records",
        zeroifnull(octet_length("body")).cast("long").alias("body_bytes"),
        "body",
    )


def quarantine_files(
    position_files: DataFrame, schedule_files: DataFrame, path: str
) -> DataFrame:
    """Append invalid files, with body and verdict, to the table at ``path`` and return all verdicts."""
    is_invalid = col("verdict").isin(*INVALID_VERDICTS)
    validated = validate_files(position_files, schedule_files)
    validated = checkpoint_dataframe(
        validated.withColumn("body", when(is_invalid, col("body")))
    )
    validated.filter(is_invalid).hint("rebalance").write.mode("append").parquet(path)
    return validated.drop("body")


def detect_schema_drift(
    position_files: DataFrame, schedule_files: DataFrame
) -> DataFrame:
    """Count the observed record fields by JSON type and flag whether the schema declares each field."""
    files = _with_elements(
        position_files,
        schedule_files,
        prefix_json_strings("body"),
        f"{STRING_PREFIX}data",
    )
    members = from_json("record", "map<string, string>", STRICT_JSON_OPTIONS)
    # Duplicate keys within a record are counted once per JSON type.
    field_types = array_distinct(transform(map_entries(members), _key_and_kind))
    records = files.select("feed", "file_id", explode_outer("elements").alias("record"))
    field_counts = (
        records.select("feed", "file_id", inline(field_types))
        .groupBy("feed", "key", "kind")
        .agg(
            count("*").alias("records"),
            count_distinct("file_id").alias("files"),
            F.min("file_id").alias("first_file_id"),
        )
    )
    field_name = substr("key", lit(len(STRING_PREFIX) + 1))
    is_declared = when(
        col("feed") == "positions", field_name.isin(POSITION_REPORT.names)
    ).otherwise(field_name.isin(FLIGHT_RECORD.names))
    return field_counts.select(
        "feed",
        field_name.alias("field_name"),
        "kind",
        is_declared.alias("declared"),
        "records",
        "files",
        "first_file_id",
    )


def _key_and_kind(member: Column) -> Column:
    value = member["value"]
    json_type = (
        when(value.isNull(), "null")
        .when(value.startswith(STRING_PREFIX), "string")
        .when(value.startswith("["), "array")
        .when(value.startswith("{"), "object")
        .when(value.isin("true", "false"), "boolean")
        .when(value.rlike("^-?[0-9]+$"), "integer")
        .otherwise("decimal")
    )
    return struct(member["key"].alias("key"), json_type.alias("kind"))


def _with_elements(
    position_files: DataFrame,
    schedule_files: DataFrame,
    json_text: Column,
    data_key: str,
) -> DataFrame:
    """Union both feeds' files and add ``elements``: an array of records as JSON strings, or null."""
    position_elements = from_json(json_text, "array<string>", STRICT_JSON_OPTIONS)
    schedule_elements = from_json(
        json_text, f"{data_key} array<string>", STRICT_JSON_OPTIONS
    )[data_key]
    return position_files.withColumns(
        {"feed": lit("positions"), "elements": position_elements}
    ).unionByName(
        schedule_files.withColumns(
            {"feed": lit("schedule"), "elements": schedule_elements}
        )
    )


def _starts_with_json() -> Column:
    # The variant parser accepts any JSON type but rejects duplicate keys.
    as_object, as_array = (
        from_json("body", schema, STRICT_JSON_OPTIONS)
        for schema in ("map<string, string>", "array<string>")
    )
    return (
        as_object.isNotNull()
        | as_array.isNotNull()
        | try_parse_json("body").isNotNull()
    )
