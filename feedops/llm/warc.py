"""Read and write web pages as sharded WARC 1.1 archives (ISO 28500)."""

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import count, groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    isnull,
    length,
    lit,
    nullif,
    sha2,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from feedops.execution import materialize
from feedops.functions.columns import is_distinct_from
from feedops.llm import shards
from feedops.llm.batches import SLICE_BYTES, text_slices
from feedops.llm.documents import join_annotations
from feedops.operators.keyed import lookup

MANIFEST_SCHEMA = (
    "shard bigint, file string, size bigint, sha256 string, records bigint, first_page_id bigint,"
    " last_page_id bigint"
)

_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "file": pa.string(),
    }
)

_WARC_VERSION = "WARC/1.1"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_DEFAULT_URL = "about:blank"
_URL_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_DEFAULT_CAPTURE_TIME = datetime(1970, 1, 1, tzinfo=UTC)


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime = _DEFAULT_CAPTURE_TIME,
    min_revisit_bytes: int = 1000,
    file_bytes: int = 10**9,
    shard_bytes: int | None = None,
) -> DataFrame:
    """Write `pages` (`page_id`, `url`, `html`) to WARC files in id order and return the manifest.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id gets a
    response record and the others get revisit records that refer to it. Each task writes an id
    range with about `shard_bytes` of payload, one gzip member per record, and rolls over to a new
    file before exceeding `file_bytes`. The same rows and arguments produce byte-identical files
    regardless of input partitioning. Set `shard_bytes` explicitly for reproducibility across
    sessions, as its default depends on the session's split size.

    Null html becomes an empty payload, a null or empty url becomes `about:blank`, and invalid URL
    characters are percent-encoded. Null ids sort first, and ties on id are broken by payload hash.
    Every row gets a record with a unique id, and duplicate rows become revisits like any other
    duplicate payload. Empty input produces an empty manifest.
    """
    spark = pages.sparkSession
    folder_uri = shards.resolve_uncommitted_folder(spark, folder)
    url = coalesce(nullif("url", lit("")), lit(_DEFAULT_URL))
    payload = coalesce("html", lit("")).cast("binary")
    pages = pages.select("page_id", url.alias("url"), payload.alias("payload"))
    pages = pages.select("*", shards.compute_salt("payload"))

    size = length("payload").alias("size")
    content_hash = unhex(sha2("payload", 256))
    page_metadata = materialize(
        pages.select("page_id", "url", "salt", size, content_hash.alias("content"))
    )
    shard_bytes = shard_bytes or shards.default_shard_bytes(spark)
    bounds = shards.compute_shard_bounds(
        page_metadata.withColumnRenamed("page_id", "key"), shard_bytes
    )
    revisits = _find_revisits(page_metadata.filter(col("size") >= min_revisit_bytes))
    join_keys = {"page_id": col("page_id"), "content": content_hash}
    records = join_annotations(pages, revisits, join_keys, "left")
    warc_date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = _gzip_members(_rows(batches), warc_date, min_revisit_bytes)
        return _write_rolling_files(members, folder_uri, file_bytes)

    sorted_df = shards.shard_and_sort(records, bounds, "page_id", "payload", "url")
    shards.commit_manifest(sorted_df.mapInArrow(write_shard, MANIFEST_SCHEMA), folder)
    return shards.read_manifest(spark, folder, MANIFEST_SCHEMA)


def read_warc(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read a committed archive as one row per record. A corrupt or truncated file fails the job.

    `payload_bytes` and the hexadecimal SHA-1 `payload_digest` describe the page's full payload.
    For revisit records, `payload` is null and `refers_to` is the page id of the original response.
    If `payloads` is false, `payload` is null for all records.
    """
    files = shards.plan_read_tasks(
        shards.read_manifest(spark, folder, MANIFEST_SCHEMA), folder
    )
    return files.mapInArrow(
        partial(_read_files, payloads=payloads), from_arrow_schema(_RECORD_SCHEMA)
    )


def _find_revisits(page_metadata: DataFrame) -> DataFrame:
    """Return duplicate pages with the id and first url of their original (the largest page id)."""
    id_desc_key = struct(isnull("page_id"), bitwise_not("page_id"), "url", "page_id")
    originals = (
        page_metadata.groupBy("content")
        .agg(F.min(id_desc_key).alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1")
        .selectExpr(
            "content", "original.page_id AS original_id", "original.url AS original_url"
        )
    )
    duplicates = lookup(
        page_metadata.select("page_id", "content"), originals, ["content"], "inner"
    )
    return duplicates.filter(is_distinct_from("page_id", "original_id")).distinct()


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for text_slice in text_slices(batch["payload"]):
            yield from batch[text_slice].to_pylist()


def _gzip_members(
    pages: Iterable[dict], warc_date: str, min_revisit_bytes: int
) -> Iterator[tuple[dict, bytes]]:
    for (page_id, payload), group in groupby(pages, itemgetter("page_id", "payload")):
        for occurrence, page in enumerate(group):
            if occurrence == 0:
                first_url = page["url"]
            elif page["original_url"] is None and len(payload) >= min_revisit_bytes:
                page.update(original_id=page_id, original_url=first_url)
            yield page, gzip.compress(
                _build_record(page, occurrence, warc_date), compresslevel=6, mtime=0
            )


def _write_rolling_files(
    members: Iterator[tuple[dict, bytes]], folder: str, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Write one shard and yield its manifest entries. An oversized record gets its own file."""
    page, member = next(members, (None, None))
    for file_index in count():
        if page is None:
            return
        with shards.PendingFile(folder) as file:
            first_page, num_records = page, 0
            while page is not None and (
                num_records == 0 or file.size + len(member) <= file_bytes
            ):
                file.write(member)
                last_page, num_records = page, num_records + 1
                page, member = next(members, (None, None))
            file_name = file.publish(
                f"pages-{first_page['shard']:07d}-{file_index:05d}", "warc.gz"
            )
        yield pa.record_batch(
            {
                "shard": [first_page["shard"]],
                "file": [file_name],
                "size": [file.size],
                "sha256": [file.sha256],
                "records": [num_records],
                "first_page_id": pa.array([first_page["page_id"]], pa.int64()),
                "last_page_id": pa.array([last_page["page_id"]], pa.int64()),
            }
        )


def _build_record(page: dict, occurrence: int, warc_date: str) -> bytes:
    """Serialize a complete WARC record, deriving its headers and digests from the page."""
    payload = page["payload"]
    is_revisit = page["original_url"] is not None
    digest = _prefixed_sha1(payload)
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else payload
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], digest, occurrence),
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(page["url"], _URL_SAFE_CHARS),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": digest,
        "WARC-Block-Digest": _prefixed_sha1(block),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(page["original_id"], digest, 0),
            "WARC-Refers-To-Target-URI": quote(page["original_url"], _URL_SAFE_CHARS),
            "WARC-Refers-To-Date": warc_date,
            "WARC-Refers-To-Page-ID": page["original_id"],
        }
    return _format_headers(_WARC_VERSION, fields) + block + _BLANK_LINE


def _format_headers(first_line: str, fields: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _record_id(page_id: int | None, digest: str, occurrence: int) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}/{occurrence}').urn}>"


def _prefixed_sha1(data: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def _read_files(
    batches: Iterable[pa.RecordBatch], payloads: bool
) -> Iterator[pa.RecordBatch]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        rows, buffered_bytes, num_records = [], 0, 0
        with shards.open_file(entry["address"]) as file, gzip.open(file) as stream:
            for fields, block in _parse_records(stream):
                rows.append(
                    _record_to_row(fields, block, payloads) | {"file": entry["file"]}
                )
                buffered_bytes, num_records = (
                    buffered_bytes + len(block),
                    num_records + 1,
                )
                if buffered_bytes >= 16 * SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
        if num_records != entry["records"]:
            raise ValueError(
                f"{entry['file']} has {num_records} of {entry['records']} records"
            )
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {version[:40]!r}")
        fields = _parse_fields(iter(lambda: stream.readline().rstrip(), b""))
        block = stream.read(int(fields["Content-Length"]))
        is_complete = stream.read(len(_BLANK_LINE)) == _BLANK_LINE
        if not is_complete or _prefixed_sha1(block) != fields["WARC-Block-Digest"]:
            raise ValueError(
                f"record {fields['WARC-Record-ID']} does not match its digest"
            )
        yield fields, block


def _parse_fields(lines: Iterable[bytes]) -> dict[str, str]:
    return dict(line.decode().split(": ", 1) for line in lines)


def _record_to_row(fields: dict[str, str], block: bytes, include_payload: bool) -> dict:
    http_headers, _, payload = block.partition(_BLANK_LINE)
    if fields["WARC-Type"] == "revisit":
        size = int(_parse_fields(http_headers.splitlines()[1:])["Content-Length"])
        payload = None
        digest = base64.b32decode(fields["WARC-Payload-Digest"].partition(":")[2])
    else:
        size = len(payload)
        digest = hashlib.sha1(payload).digest()
    page_id = fields.get("WARC-Page-ID")
    refers_to = fields.get("WARC-Refers-To-Page-ID")
    return {
        "page_id": page_id and int(page_id),
        "url": fields["WARC-Target-URI"],
        "record_id": fields["WARC-Record-ID"],
        "record_type": fields["WARC-Type"],
        "refers_to": refers_to and int(refers_to),
        "payload_bytes": size,
        "payload_digest": digest.hex(),
        "payload": payload if include_payload else None,
    }
