"""Licence detection by hash lookup of normalized text.

Normalization ignores case, whitespace, punctuation, comment and list markers, copyright lines and
spelling variants, similar to the SPDX matching guidelines. Digests of the normalized text are
joined to those of known licences. Each document is hashed in full, by paragraph and by line, so
notices embedded in other text are also detected. Only complete segments match: a licence with a
modified clause, or a sentence that merely mentions a licence, does not.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    size,
    sort_array,
    when,
)

from feedops.functions.columns import is_true
from feedops.llm.batches import limit_batch_bytes, split_batches
from feedops.llm.documents import text_or_empty
from feedops.llm.license_texts import iter_license_texts
from feedops.operators.keyed import Measured, lookup

# Maps word variants to their canonical form. Words mapped to an empty string are dropped.
_EQUIVALENT_WORDS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "authorisation": "authorization",
    "authorised": "authorized",
    "behaviour": "behavior",
    "centre": "center",
    "favour": "favor",
    "fulfil": "fulfill",
    "https": "http",
    "judgement": "judgment",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "offence": "offense",
    "organisation": "organization",
    "recognised": "recognized",
    "sublicence": "sublicense",
    "whilst": "while",
    **dict.fromkeys(["available", "distributed", "published", "released"], "licensed"),
    **dict.fromkeys(
        ["content", "document", "file", "program", "programme", "project"], "work"
    ),
    **dict.fromkeys(["code", "library", "software"], "work"),
    **dict.fromkeys(["a", "the", "v", "version"], ""),
    **{
        f"{name}v{major}": f"{name}{major}"
        for name in ("", "gpl", "lgpl", "agpl")
        for major in range(1, 5)
    },
}

_WORD_PATTERN = re.compile(r"[^\W_]+|&")
_COPYRIGHT_LINE_PATTERN = (
    r"(?:copyright[\s:]*(?:\(c\)|©|\d{4}|[\[<{])|©|\(c\)\s*\d{4}).*"
)
_LIST_MARKER_PATTERN = r"\(?(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)]\s"
_IGNORED_PREFIX_PATTERN = re.compile(
    rf"[^\w(©]*+(?:{_COPYRIGHT_LINE_PATTERN}|{_LIST_MARKER_PATTERN})"
)

# On its own line, this is treated as part of the copyright notice preceding a licence.
_RIGHTS_RESERVED_TEXT = "allrightsreserved"

_SEGMENT_TYPE = pa.struct(
    {"scope": pa.string(), "line": pa.int64(), "digest": pa.binary()}
)


def built_in_catalog(spark: SparkSession) -> DataFrame:
    """Return the built-in short licences, headers and notices as `license` and `text` columns."""
    identifiers, texts = zip(*iter_license_texts())
    return spark.createDataFrame(pa.table({"license": identifiers, "text": texts}))


def find_license_matches(
    docs: DataFrame, catalog: DataFrame | None = None
) -> DataFrame:
    """Return one row per matching segment and `license`, with `doc_id`, `scope` and `line`.

    `scope` is `text`, `paragraph` or `line`, and `line` is the segment's 1-based start line. Pass a
    `catalog` with `license` and `text` columns, such as the full SPDX list, to replace the built-in
    one. Null, empty and duplicate catalog entries are ignored.
    """

    @arrow_udf("binary")
    def hash_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_digest(normalize_lines(text)) for text in texts.to_pylist()], pa.binary()
        )

    limit_batch_bytes(docs.sparkSession)
    catalog = built_in_catalog(docs.sparkSession) if catalog is None else catalog
    known_digests = catalog.select(
        "license", hash_texts(text_or_empty()).alias("digest")
    ).distinct()
    known_digests = Measured.of(
        known_digests.filter("license IS NOT NULL")
    ).broadcast_if_small()
    segments = docs.select(col("doc_id").cast("bigint"), text_or_empty()).mapInArrow(
        _hash_segment_batches, "doc_id bigint, scope string, line bigint, digest binary"
    )
    return lookup(segments, known_digests, ["digest"], "inner").drop("digest")


def scan_licenses(docs: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Return `doc_id`, the sorted detected `licenses` and `is_license_text` for each input row.

    If the full document matches a known text, only that licence is listed. Null or empty text has
    no licences. Matches are combined across rows with the same id, including null ids.
    """
    full_text_licenses = collect_set(when(col("scope") == "text", col("license")))
    matches_by_doc = (
        find_license_matches(docs, catalog)
        .groupBy("doc_id")
        .agg(full_text_licenses.alias("whole"), collect_set("license").alias("any"))
    )
    is_full_match = is_true(size("whole") > 0)
    licenses = coalesce(when(is_full_match, col("whole")), "any", array())
    return lookup(
        docs.select("doc_id"), matches_by_doc, ["doc_id"], match_nulls=True
    ).select(
        "doc_id",
        sort_array(licenses).alias("licenses"),
        is_full_match.alias("is_license_text"),
    )


def normalize_lines(text: str) -> list[str]:
    """Normalize each line by concatenating its canonical words. Copyright lines become empty."""
    lines = []
    for line in text.lower().splitlines():
        ignored_prefix = _IGNORED_PREFIX_PATTERN.match(line)
        words = _WORD_PATTERN.findall(
            line, ignored_prefix.end() if ignored_prefix else 0
        )
        lines.append("".join(map(_EQUIVALENT_WORDS.get, words, words)))
    return lines


def _digest(lines: list[str]) -> bytes:
    text = "".join(line for line in lines if line != _RIGHTS_RESERVED_TEXT) or "".join(
        lines
    )
    return hashlib.blake2b(text.encode(), digest_size=16).digest()


def _hash_segments(text: str) -> Iterator[tuple[str, int, bytes]]:
    """Yield (scope, start line, digest) for the full text, each paragraph and each line.

    A segment that fits several scopes is emitted once, with the widest scope.
    """
    lines = normalize_lines(text)
    non_empty_count = len(lines) - lines.count("")
    if non_empty_count:
        yield "text", 1, _digest(lines)
    start = 1
    for is_paragraph, group in groupby(lines, bool):
        group = list(group)
        if is_paragraph and 1 < len(group) < non_empty_count:
            yield "paragraph", start, _digest(group)
        if is_paragraph and non_empty_count > 1:
            yield from (
                ("line", lineno, _digest([line]))
                for lineno, line in enumerate(group, start)
            )
        start += len(group)


def _hash_segment_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        segments = pa.array(
            [list(_hash_segments(text)) for text in batch["text"].to_pylist()],
            pa.list_(_SEGMENT_TYPE),
        )
        doc_ids = batch["doc_id"].take(segments.value_parent_indices())
        yield pa.RecordBatch.from_struct_array(segments.flatten()).add_column(
            0, "doc_id", doc_ids
        )
