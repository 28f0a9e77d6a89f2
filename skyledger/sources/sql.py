"""DuckDB common table expressions (CTEs) that decode the raw feed files."""

from pyspark.sql.types import ArrayType, DataType, StructType

from skyledger.schemas import DOUBLE, FLIGHT_RECORD, POSITION_JSON, TEXT


def _decode_json_sql(json_expr: str, data_type: DataType) -> str:
    """Build SQL that converts a JSON value to ``data_type``, yielding null on a type mismatch."""
    if isinstance(data_type, StructType):
        field_exprs = {
            field.name: _decode_json_sql(
                f"({json_expr} -> '{field.name}')", field.dataType
            )
            for field in data_type
        }
        return (
            "{"
            + ", ".join(f"'{name}': {expr}" for name, expr in field_exprs.items())
            + "}"
        )
    if isinstance(data_type, ArrayType):
        array_expr = f"[{_decode_json_sql('element', data_type.elementType)} FOR element IN json_extract({json_expr}, '$[*]')]"
        return f"if(json_type({json_expr}) = 'ARRAY', {array_expr}, NULL)"
    if data_type == TEXT:
        return f"({json_expr} ->> '$')"
    json_types = (
        "'BIGINT', 'UBIGINT', 'DOUBLE'"
        if data_type == DOUBLE
        else "'BIGINT', 'UBIGINT'"
    )
    return f"if(json_type({json_expr}) IN ({json_types}), try_cast({json_expr} ->> '$' AS {data_type.simpleString()}), NULL)"


def documents(table: str) -> str:
    """Build a subquery over ``table`` that adds ``doc``: the body parsed as JSON, or null if it is malformed."""
    return f"(SELECT *, if(json_valid(body), body, NULL)::JSON AS doc FROM {table})"


FILE_RECORDS_CTE = f"""schedule_elements AS (
    SELECT file_id, json_extract(doc, '$.data[*]') AS elements FROM {documents("schedule_files")}),
file_records AS (
    SELECT file_id, record_index, unnest({_decode_json_sql("item", FLIGHT_RECORD)})
    FROM (SELECT file_id, (generate_subscripts(elements, 1) - 1)::INTEGER AS record_index, unnest(elements) AS item
          FROM schedule_elements))"""

FILE_REPORTS_CTE = rf"""position_elements AS (
    SELECT file_id, unnest(CASE
               WHEN json_type(doc) = 'OBJECT' THEN [doc]
               WHEN json_type(doc) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(doc, '$[*]'))
               THEN json_extract(doc, '$[*]')
               ELSE ['{{}}'::JSON] END) AS item
    FROM {documents("position_files")} WHERE regexp_matches(body, '[^ \t\r\n]')),
raw_reports AS (SELECT file_id, unnest({_decode_json_sql("item", POSITION_JSON)}) FROM position_elements),
file_reports AS (SELECT * REPLACE (try(make_timestamp(LastUpdate * 1000000)) AS LastUpdate) FROM raw_reports)"""
