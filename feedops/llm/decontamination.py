"""Detection of benchmark items in a corpus, even when their numbers, units or names were changed.

Items and documents are converted to templates, and their word windows (n-grams) are joined by hash.
Matches at the same relative offset form an alignment, which counts only if its slots are
consistent: each item value must map to a single value, and distinct names must stay distinct.

A size-bounded Bloom filter drops nearly all corpus windows before the join. It has no false
negatives, so the benchmark can be any size.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    bit_or,
    col,
    collect_set,
    concat,
    count,
    exists,
    explode,
    flatten,
    min_by,
    sequence,
    size,
    struct,
)

from feedops.llm.batches import limit_batch_bytes, split_batches
from feedops.llm.documents import join_annotations, text_hash, text_or_empty
from feedops.llm.templates import MATCH_MODES, Templates
from feedops.operators.keyed import Measured, lookup

_WINDOW_SCHEMA = (
    "words bigint, reading bigint, width bigint, template bigint, position bigint,"
    " names array<bigint>, quantities array<bigint>, id bigint, text_hash bigint"
)
_TEMPLATE_KEY = ["reading", "width", "template"]

# Bloom filter size in 64-bit blocks per window, capped at 32 MiB in total.
_BLOOM_BLOCKS_PER_WINDOW = 4
_MAX_BLOOM_BLOCKS = 2**22


@dataclass(frozen=True)
class Decontaminator:
    """Matches windows of `window_words` words, ignoring case, whitespace and punctuation.

    An item has leaked into a document if consistent alignments cover `min_coverage` of its words,
    or a single one covers `passage_words`. Items shorter than a window must match in full. Items
    with null text or fewer than `min_item_words` words are not distinctive and are ignored. Passages
    with less than half a window of literal words, such as a row of numbers, only match verbatim.
    """

    window_words: int = 6
    min_coverage: float = 0.7
    passage_words: int = 13
    min_item_words: int = 4

    def leaks(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return one row per `doc_id` and matching `item_id` from `benchmark` (`item_id`, `text`).

        Each row has the item's `coverage` and a `reparameterized` flag. Null and empty documents
        never match. Rows that share an id, including a null id, are reported as one.
        """
        items = _select_hashed_texts(benchmark, "item_id")
        items = Measured.of(
            items.mapInArrow(self._item_windows, f"{_WINDOW_SCHEMA}, bits bigint")
        )
        non_key_columns = [
            name for name in items.rows.columns if name not in _TEMPLATE_KEY
        ]
        item_windows = items.broadcast_if_small().withColumnsRenamed(
            {name: f"item_{name}" for name in non_key_columns}
        )
        matches = lookup(
            _find_candidate_windows(docs, items.rows),
            item_windows,
            _TEMPLATE_KEY,
            "inner",
        )
        return self._leaked(
            _find_consistent_alignments(matches.withColumnRenamed("id", "doc_id"))
        )

    def report(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, a `contaminated` flag and the number of leaked items.

        `item_id`, `coverage` and `reparameterized` describe the highest-coverage item, or are null.
        """
        leak = struct("item_id", "coverage", "reparameterized")
        best_match = min_by(leak, struct(-col("coverage"), "item_id")).alias("best")
        leaks_by_doc = (
            self.leaks(docs, benchmark)
            .groupBy("doc_id")
            .agg(count("*").alias("items"), best_match)
        )
        return lookup(
            docs.select("doc_id"), leaks_by_doc, ["doc_id"], match_nulls=True
        ).selectExpr(
            "doc_id",
            "items IS NOT NULL AS contaminated",
            "coalesce(items, 0) AS n_items",
            "best.*",
        )

    def clean(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Drop the rows of `docs` whose `doc_id` is contaminated, preserving all columns."""
        contaminated_ids = self.leaks(docs, benchmark).select("doc_id")
        return join_annotations(
            docs, contaminated_ids, {"doc_id": col("doc_id")}, "anti"
        )

    def _item_windows(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        widths = range(
            min(self.min_item_words, self.window_words), self.window_words + 1
        )
        has_target_width = pc.field("width") == pc.min_element_wise(
            pc.field("words"), self.window_words
        )
        for batch in split_batches(batches):
            windows = _windows(batch, widths, None)
            windows = windows.filter(
                has_target_width & (pc.field("words") >= self.min_item_words)
            )
            bit_masks = pa.array(_bloom_bit_masks(windows["template"].to_numpy()))
            yield from windows.append_column("bits", bit_masks).to_batches()

    def _leaked(self, alignments: DataFrame) -> DataFrame:
        coverage = (size(collect_set("word")) / col("item_words")).alias("coverage")
        has_passage = col("span") >= self.passage_words
        return (
            alignments.select("*", size("covered").alias("span"))
            .select("*", explode("covered").alias("word"))
            .groupBy("doc_id", "item_id", "item_text_hash", "item_words")
            .agg(
                coverage, F.max("span").alias("span"), F.max("changed").alias("changed")
            )
            .filter((col("coverage") >= self.min_coverage) | has_passage)
            .groupBy("doc_id", "item_id")
            .agg(
                F.max("coverage").alias("coverage"),
                F.max("changed").alias("reparameterized"),
            )
        )


def _select_hashed_texts(df: DataFrame, id_column: str) -> DataFrame:
    return df.select(
        col(id_column).cast("bigint").alias("id"), text_hash(), text_or_empty()
    )


def _find_candidate_windows(docs: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Return the document windows that pass a Bloom filter built from `item_windows`."""
    window_count, widths = item_windows.agg(count("*"), collect_set("width")).first()
    blocks = np.zeros(
        min(
            2 ** (window_count * _BLOOM_BLOCKS_PER_WINDOW).bit_length(),
            _MAX_BLOOM_BLOCKS,
        ),
        np.int64,
    )
    block_index = col("template").bitwiseAND(len(blocks) - 1).alias("cell")
    block_masks = (
        item_windows.groupBy(block_index).agg(bit_or("bits").alias("bits")).toArrow()
    )
    blocks[block_masks["cell"].to_numpy()] = block_masks["bits"].to_numpy()
    bloom_broadcast = docs.sparkSession.sparkContext.broadcast(blocks)

    def probe_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            if widths:
                yield from _windows(
                    batch, widths, bloom_broadcast.value
                ).combine_chunks().to_batches()

    limit_batch_bytes(docs.sparkSession)
    return _select_hashed_texts(docs, "doc_id").mapInArrow(
        probe_batches, _WINDOW_SCHEMA
    )


def _windows(
    batch: pa.RecordBatch, widths: Iterable[int], bloom_filter: np.ndarray | None
) -> pa.Table:
    """Extract a batch's text windows in every match mode, applying `bloom_filter` if given."""
    templates = Templates(batch["text"].to_pylist())
    tables = []
    for width in widths:
        for match_mode in MATCH_MODES:
            starts, hashes = templates.window_hashes(match_mode, width)
            selection = (
                slice(None)
                if bloom_filter is None
                else _probe_bloom_filter(hashes, bloom_filter)
            )
            tables.append(
                templates.windows(
                    match_mode, width, starts[selection], hashes[selection]
                )
            )
    windows = pa.concat_tables(tables)
    for name in ("id", "text_hash"):
        windows = windows.append_column(name, batch[name].take(windows["row"]))
    return windows.drop_columns("row")


def _bloom_bit_masks(hashes: np.ndarray) -> np.ndarray:
    """Return the bit mask each hash sets in its block. The hash's low bits select the block."""
    return (
        (1 << (hashes >> 58 & 63))
        | (1 << (hashes >> 52 & 63))
        | (1 << (hashes >> 46 & 63))
    )


def _probe_bloom_filter(hashes: np.ndarray, bloom_filter: np.ndarray) -> np.ndarray:
    blocks = bloom_filter.take(hashes & (len(bloom_filter) - 1))
    candidates = np.flatnonzero(blocks != 0)
    return candidates[_bloom_bit_masks(hashes[candidates]) & ~blocks[candidates] == 0]


def _find_consistent_alignments(matches: DataFrame) -> DataFrame:
    """Return each consistent alignment's `covered` item words and whether it `changed` a slot.

    Literal windows are aligned separately, so a verbatim passage always counts. An alignment has at
    most eight windows per item word, which bounds the size of the collected arrays.
    """
    is_literal = (col("reading") == MATCH_MODES[0]).alias("is_literal")
    shift = (col("position") - col("item_position")).alias("shift")
    pair_keys = ["doc_id", "text_hash", "item_id", "item_text_hash", "item_words"]
    word_positions = sequence("item_position", col("item_position") + col("width") - 1)
    alignments = matches.groupBy(*pair_keys, is_literal, shift).agg(
        _collect_array_union(word_positions).alias("covered"),
        _collect_bindings("names"),
        _collect_bindings("quantities"),
    )
    is_consistent = (
        _all_distinct("names.old")
        & _all_distinct("names.new")
        & _all_distinct("quantities.old")
    )
    has_changed_slot = exists(
        concat("names", "quantities"), lambda slot: slot["old"] != slot["new"]
    )
    return alignments.filter(is_consistent).select(
        *pair_keys, "covered", has_changed_slot.alias("changed")
    )


def _collect_bindings(slot_column: str) -> Column:
    """Aggregate the distinct pairs of item value (`old`) and document value (`new`)."""
    pairs = arrays_zip(
        col(f"item_{slot_column}").alias("old"), col(slot_column).alias("new")
    )
    return _collect_array_union(pairs).alias(slot_column)


def _collect_array_union(array_column: Column) -> Column:
    return array_distinct(flatten(collect_set(array_column)))


def _all_distinct(array_column: str) -> Column:
    return size(array_distinct(array_column)) == size(array_column)
