"""Near-duplicate detection with 64-bit SimHash fingerprints (Charikar, 2002).

Two fingerprints within Hamming distance d have equal bytes in at least 8 - d positions. An inverted
index from (position, byte) to fingerprints generates candidate pairs. Within each posting list,
pairs with too few matching bytes are filtered out, and the remaining candidates are verified by
Hamming distance.

A posting list for one (position, byte) holds 1/256 of the corpus. For larger corpora, the lists are
therefore intersected with those of additional positions until they are short. The guaranteed number
of matching bytes ensures that no pair is lost. Lists that remain long, such as those of dense
clusters, are split into tiles.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    lower,
    lpad,
    pmod,
    sequence,
    xxhash64,
)

from feedops.execution import CountedDataFrame, counted, materialize
from feedops.functions.columns import is_distinct_from
from feedops.llm.batches import limit_batch_bytes, run_starts, rebatch_by_key
from feedops.llm.documents import join_annotations, text_hash, unique_column_name
from feedops.operators.components import connected_components, union_trees
from feedops.operators.keyed import Measured, lookup, top_per_key

_FINGERPRINT_BYTES = 8
_SHINGLE_SEED = 42

# Row v holds the bits of the byte value v, least significant first.
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


@dataclass(frozen=True)
class SimHash:
    """Clusters texts whose fingerprints differ in at most `max_distance` bits.

    Texts are ASCII-lowercased, split on ASCII whitespace and turned into shingles of
    `shingle_words` words. A shorter text is a single shingle. A null or blank text has fingerprint
    zero, which is matched like any other.

    `list_length` is the target mean posting list length, and lists longer than `block_rows` are
    split into tiles. Neither setting affects the result.
    """

    shingle_words: int = 4
    max_distance: int = 4
    list_length: float = 64
    block_rows: int = 512

    def __post_init__(self):
        if not 0 <= self.max_distance < _FINGERPRINT_BYTES:
            raise ValueError(
                f"max_distance must be from 0 to {_FINGERPRINT_BYTES - 1} to leave an equal byte"
            )

    @property
    def min_shared_bytes(self) -> int:
        return _FINGERPRINT_BYTES - self.max_distance

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return the `doc_id`, hexadecimal `fingerprint` and `component_id` of each row.

        `component_id` is the smallest id in the connected component, or null if all its ids are.
        """
        hex_str = lower(lpad(F.hex("fingerprint"), 2 * _FINGERPRINT_BYTES, "0"))
        return self._members(docs).select(
            "doc_id", hex_str.alias("fingerprint"), "component_id"
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the document with the smallest id in each component, with all its columns.

        If several rows have the same id and text, one is kept. Only those rows need a shuffle.
        """
        members = materialize(self._members(docs))
        is_duplicate = is_distinct_from("doc_id", "component_id")
        join_keys = {"doc_id": col("doc_id"), "text_hash": text_hash()}
        duplicate_keys = members.filter(is_duplicate).select(*join_keys)
        tied_keys = (
            members.filter(~is_duplicate)
            .groupBy(*join_keys)
            .count()
            .filter("count > 1")
        )
        tied_keys = counted(tied_keys.select(*join_keys))
        unique_docs = join_annotations(
            docs, duplicate_keys.union(tied_keys.rows), join_keys, "anti"
        )
        if not tied_keys.size:
            return unique_docs
        tied_docs = join_annotations(docs, tied_keys.rows, join_keys, "semi")
        rank_col = unique_column_name(docs, "place")
        deduplicated = top_per_key(
            tied_docs, ["doc_id", "text"], ["doc_id"], 1, rank=rank_col
        )
        return unique_docs.union(deduplicated.drop(rank_col))

    def fingerprint(self, text: bytes) -> int:
        """Return the bitwise strict majority of the shingles' XXH64 hashes as a signed integer."""
        words = text.lower().split()
        width = min(self.shingle_words, len(words))
        shingles = map(
            b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SHINGLE_SEED)), "<u8"
        )
        by_position = hashes.view(np.uint8).reshape(-1, _FINGERPRINT_BYTES).T
        bit_counts = [
            np.bincount(values, minlength=256) for values in by_position
        ] @ _BYTE_TO_BITS
        return (
            np.packbits(2 * bit_counts > len(hashes), bitorder="little")
            .view("<i8")
            .item()
        )

    def links(self, fingerprints: CountedDataFrame) -> DataFrame:
        """Return edges (`node`, `other`) spanning each cluster of the distinct `fingerprint`s."""
        postings = self._postings(fingerprints)
        tiles = self._tiled(postings).repartition("tile").sortWithinPartitions("tile")
        return tiles.mapInArrow(self._link_tiles, "node bigint, other bigint")

    def _members(self, docs: DataFrame) -> DataFrame:
        @arrow_udf("bigint")
        def fingerprint_udf(texts: pa.Array) -> pa.Array:
            return pa.array(
                [self.fingerprint(text.as_py() or b"") for text in texts], pa.int64()
            )

        limit_batch_bytes(docs.sparkSession)
        fingerprint = fingerprint_udf(col("text").cast("binary")).alias("fingerprint")
        hashed_docs = materialize(docs.select("doc_id", text_hash(), fingerprint))
        # Collapse all documents with the same fingerprint into a single node.
        nodes = counted(
            hashed_docs.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
        )
        labels = connected_components(self.links(nodes)).withColumnRenamed(
            "node", "fingerprint"
        )
        labeled_nodes = lookup(labels, nodes.rows, ["fingerprint"], "inner")
        min_ids = labeled_nodes.groupBy("component").agg(
            F.min("first_id").alias("linked_id")
        )
        components = lookup(
            nodes.rows, lookup(labels, min_ids, ["component"]), ["fingerprint"]
        )
        component_id = coalesce("linked_id", "first_id").alias("component_id")
        # Materialize both sides so Spark can split partitions skewed by heavily duplicated texts.
        components = materialize(components.select("fingerprint", component_id))
        return lookup(hashed_docs, components, ["fingerprint"])

    def _postings(self, fingerprints: CountedDataFrame) -> DataFrame:
        """Index each fingerprint by its bytes at every combination of `depth` leading positions.

        Near-duplicates differ in at most `max_distance` positions, so their first `depth` matching
        positions are among the first `depth + max_distance`.
        """
        depth = 1
        while (
            depth < self.min_shared_bytes
            and fingerprints.size / 256**depth > self.list_length
        ):
            depth += 1
        byte_exprs = [
            f"{position * 256} + (shiftright(fingerprint, {8 * position}) & 255)"
            for position in range(depth + self.max_distance)
        ]
        list_keys = ", ".join(
            f"xxhash64({', '.join(key)})" for key in combinations(byte_exprs, depth)
        )
        return fingerprints.rows.selectExpr(
            "fingerprint", f"explode(array({list_keys})) AS list"
        )

    def _tiled(self, postings: DataFrame) -> DataFrame:
        """Split long posting lists into blocks, one tile per block pair. Short lists get one tile."""
        long_lists = (
            postings.groupBy("list")
            .agg(ceil(count("*") / self.block_rows).alias("blocks"))
            .filter("blocks > 1")
        )
        joined = lookup(
            postings, Measured.of(long_lists).broadcast_if_small(), ["list"]
        )
        num_blocks = coalesce("blocks", lit(1))
        block_id = pmod(xxhash64("fingerprint"), num_blocks)
        tile_id = xxhash64(
            "list", least(block_id, "partner"), greatest(block_id, "partner")
        )
        replicated = joined.withColumn(
            "partner", explode(sequence(lit(0), num_blocks - 1))
        )
        return replicated.select(tile_id.alias("tile"), "fingerprint")

    def _link_tiles(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Emit a spanning forest of the near-duplicate pairs, so dense clusters yield few edges."""
        for batch in rebatch_by_key(batches, "tile"):
            fingerprints = batch["fingerprint"].to_numpy()
            nodes, node_idx = np.unique(fingerprints, return_inverse=True)
            roots = np.arange(len(nodes))
            for left, right in self._near_pairs(batch["tile"].to_numpy(), fingerprints):
                roots = union_trees(roots, node_idx[left], node_idx[right])
            is_child = nodes[roots] != nodes
            yield pa.record_batch(
                {"node": nodes[is_child], "other": nodes[roots[is_child]]}
            )

    def _near_pairs(
        self, tile_ids: np.ndarray, fingerprints: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield near-duplicate index pairs within tiles, vectorized over one offset at a time."""
        bounds = np.append(run_starts(tile_ids), len(tile_ids))
        lengths = np.diff(bounds)
        left = np.arange(len(tile_ids))
        tile_end = np.repeat(bounds[1:], lengths)
        for offset in range(1, lengths.max()):
            left = left[left + offset < tile_end[left]]
            diff_bits = (fingerprints[left] ^ fingerprints[left + offset]).view(
                np.uint64
            )
            shared_bytes = np.bitwise_count(
                (diff_bits.view(np.uint8) == 0).view(np.uint64)
            )
            candidates = np.flatnonzero(shared_bytes >= self.min_shared_bytes)
            matches = left[
                candidates[np.bitwise_count(diff_bits[candidates]) <= self.max_distance]
            ]
            yield matches, matches + offset
