"""Serialize and parse recommendation lists, which are stored in two JSON formats.

The old format is an object whose `ids`, `documents`, `metadatas` and `distances` are parallel
arrays of arrays. The new format is an array of objects with `id`, `title`, `publishedAt` and
`distance`. In DataFrames a hit is a struct of `url`, `title`, `published_at` and `distance`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    col,
    explode,
    flatten,
    forall,
    get,
    posexplode_outer,
    struct,
    transform,
    when,
)

from feedops.functions.columns import ColumnOrName, evaluate_once
from feedops.functions.json_text import JsonField, to_json_with_nulls, with_json_fields
from feedops.functions.times import format_utc, from_epoch, parse_timestamp

_NEW_FORMAT_SCHEMA = (
    "array<struct<id: string, title: string, publishedAt: string, distance: double>>"
)
_FIELDS = {
    "titles": JsonField("documents", "array<array<string>>"),
    "urls": JsonField("ids", "array<array<string>>"),
    "metadatas": JsonField("metadatas", "array<array<struct<publishedAt: bigint>>>"),
    "distances": JsonField("distances", "array<array<double>>"),
    "entries": JsonField(None, _NEW_FORMAT_SCHEMA),
}


def format_hits(hits: ColumnOrName) -> Column:
    """Serialize an array of hits to a JSON string in the new format."""

    def to_entry(hit: Column) -> Column:
        return struct(
            hit.url.alias("id"),
            hit.title.alias("title"),
            format_utc(hit.published_at).alias("publishedAt"),
            hit.distance.alias("distance"),
        )

    return to_json_with_nulls(transform(hits, to_entry))


def parse_results(served_df: DataFrame) -> DataFrame:
    """Parse `result` into `shape` (`old` or `new`) and `hits`; both are null if it is invalid."""
    arrays = struct(
        flatten("_fields.titles").alias("titles"),
        *map(_flatten_field, ("urls", "metadatas", "distances")),
        col("_fields.entries"),
    )
    parsed = col("_lists")

    def parse_old_hit(title: Column, index: Column) -> Column:
        published_at = from_epoch(get(parsed.metadatas, index).publishedAt)
        return _build_hit_struct(
            get(parsed.urls, index), title, published_at, get(parsed.distances, index)
        )

    def parse_new_hit(entry: Column) -> Column:
        return _build_hit_struct(
            entry.id, entry.title, parse_timestamp(entry.publishedAt), entry.distance
        )

    is_old = parsed.titles.isNotNull()
    is_new = forall(parsed.entries, lambda entry: entry.isNotNull())
    hits = when(is_old, transform(parsed.titles, parse_old_hit)).when(
        is_new, transform(parsed.entries, parse_new_hit)
    )
    return (
        with_json_fields(served_df, "result", "_fields", _FIELDS)
        .withColumn("_lists", evaluate_once(arrays))
        .withColumns({"shape": when(is_old, "old").when(is_new, "new"), "hits": hits})
        .drop("_fields", "_lists")
    )


def explode_served_hits(served_df: DataFrame) -> DataFrame:
    """Explode `result`, in either format, into one row per hit with its 1-based `rank`."""
    other_cols = [name for name in served_df.columns if name != "result"]
    return (
        parse_results(served_df)
        .select(*other_cols, "shape", posexplode_outer("hits").alias("index", "hit"))
        .filter(col("index").isNotNull())
        .select(
            *other_cols,
            "shape",
            (col("index").cast("bigint") + 1).alias("rank"),
            "hit.*",
        )
    )


def extract_legacy_titles(served_df: DataFrame) -> DataFrame:
    """Explode `documents` into `title` rows where it is an array of arrays of strings or nulls."""
    fields = {"titles": _FIELDS["titles"]._replace(text_only=True)}
    parsed_df = with_json_fields(served_df, "result", "_fields", fields)
    return parsed_df.select(explode(flatten("_fields.titles")).alias("title"))


def _flatten_field(name: str) -> Column:
    return flatten(array_compact(f"_fields.{name}")).alias(name)


def _build_hit_struct(
    url: Column, title: Column, published_at: Column, distance: Column
) -> Column:
    return struct(
        url.alias("url"),
        title.alias("title"),
        published_at.alias("published_at"),
        distance.alias("distance"),
    )
