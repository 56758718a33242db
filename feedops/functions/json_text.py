"""Strict JSON parsing and null-preserving JSON serialization."""

import json
from collections.abc import Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    concat,
    from_json,
    get,
    lit,
    lower,
    schema_of_variant,
    size,
    struct,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from feedops.functions.columns import ColumnOrName, column, evaluate_once

_END_SENTINEL = "end of text"


class JsonField(NamedTuple):
    """A top-level `key` to extract (None for the whole document) and the SQL `type` to cast it to.

    Supports arrays, structs, string, bigint and double. Values that cannot be cast become null;
    any value can be cast to string as its JSON text. With `text_only`, a nested string array
    becomes null as a whole unless it contains only strings and nulls.
    """

    key: str | None
    type: str
    text_only: bool = False


def with_json_fields(
    df: DataFrame,
    json_col: ColumnOrName,
    output_col: str,
    fields: Mapping[str, JsonField],
) -> DataFrame:
    """Parse `fields` into the struct `output_col`, or null unless `json_col` is one JSON value.

    Spark's parser handles nearly all rows, but rejects valid JSON that has duplicate keys or is too
    large. Only rejected rows fall back to Python, which keeps the last value of a duplicate key.
    The only remaining limit is the Python parser's nesting depth, which is thousands of levels.
    """
    schema = StructType.fromDDL(
        ", ".join(f"{key} {field.type}" for key, field in fields.items())
    )
    arrow_type = to_arrow_type(schema)

    @arrow_udf(schema)
    def parse_fallback(texts: pa.Array) -> pa.Array:
        records = [
            None if text is None else _parse_json_fields(text, fields, arrow_type)
            for text in texts.tolist()
        ]
        return pa.array(records, arrow_type)

    parse_failed = col("_document").isNull()
    parsed = struct(
        *[
            _extract_variant_field("_document", field).alias(key)
            for key, field in fields.items()
        ]
    )
    value = when(
        parse_failed, parse_fallback(when(parse_failed, column(json_col)))
    ).otherwise(parsed)
    variant_df = df.withColumn("_document", evaluate_once(_parse_json_strict(json_col)))
    return variant_df.withColumn(output_col, evaluate_once(value)).drop("_document")


def to_json_with_nulls(value: Column) -> Column:
    """Serialize to JSON, keeping null fields and leaving non-ASCII characters unescaped."""
    return to_json(value, {"ignoreNullFields": "false"})


def constant(value: list, data_type: str) -> Column:
    """Build a literal column from a list, passing it as JSON to avoid a JVM call per element."""
    return from_json(lit(json.dumps(value)), data_type)


def _parse_json_strict(json_col: ColumnOrName) -> Column:
    """Parse `json_col` as a variant, returning null unless it contains exactly one JSON value.

    Spark's parsers ignore trailing content after the first value, so the input is wrapped in an
    array whose second and final element must be a sentinel.
    """
    wrapped = try_parse_json(concat(lit("["), json_col, lit(f',"{_END_SENTINEL}"]')))
    validated = F.filter(
        array(wrapped.try_cast("array<variant>")),
        lambda items: (size(items) == 2)
        & (get(items, 1).try_cast("string") == _END_SENTINEL),
    )
    return get(get(validated, 0), 0)


def _extract_variant_field(variant_col: str, field: JsonField) -> Column:
    path = "$" if field.key is None else f"$.{field.key}"
    value = try_variant_get(variant_col, path, field.type)
    if not field.text_only:
        return value
    actual_type = lower(
        schema_of_variant(try_variant_get(variant_col, path, "variant"))
    )
    null_types = [
        f"{'array<' * depth}void{'>' * depth}"
        for depth in range(field.type.count("<") + 1)
    ]
    return when(actual_type.isin(field.type, *null_types), value)


def _parse_json_fields(
    text: str, fields: Mapping[str, JsonField], schema: pa.StructType
) -> dict | None:
    try:
        # `int` rejects the literals NaN and Infinity, which are not valid JSON.
        document = json.loads(text, parse_constant=int, parse_int=_parse_number)
    except (ValueError, RecursionError):
        return None
    values_by_key = {None: document, **(document if isinstance(document, dict) else {})}
    return {
        name: _cast_value(values_by_key.get(field.key), schema[name].type)
        for name, field in fields.items()
        if not field.text_only
        or _is_string_or_null(values_by_key.get(field.key), schema[name].type)
    }


def _parse_number(digits: str) -> int | float:
    return int(digits) if len(digits) <= 38 else float(digits)


def _cast_value(value: object, target_type: pa.DataType) -> object:
    """Cast `value` to `target_type`, matching Spark's variant cast semantics."""
    if value is None:
        return None
    if pa.types.is_list(target_type) and isinstance(value, list):
        return [_cast_value(item, target_type.value_type) for item in value]
    if pa.types.is_struct(target_type) and isinstance(value, dict):
        return {
            field.name: _cast_value(value.get(field.name), field.type)
            for field in target_type
        }
    if pa.types.is_nested(target_type):
        return None
    if pa.types.is_string(target_type):
        if not isinstance(value, str):
            value = json.dumps(
                value, ensure_ascii=False, separators=(",", ":"), sort_keys=True
            )
        return value.encode(errors="replace").decode()
    try:
        number = float(value) if pa.types.is_floating(target_type) else int(value)
        return pa.scalar(number, target_type).as_py()
    except (OverflowError, TypeError, ValueError):
        return None


def _is_string_or_null(value: object, target_type: pa.DataType) -> bool:
    if pa.types.is_list(target_type) and isinstance(value, list):
        return all(_is_string_or_null(item, target_type.value_type) for item in value)
    return value is None or (pa.types.is_string(target_type) and isinstance(value, str))
