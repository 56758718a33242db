import base64
import gzip
import hashlib
import zlib
from pathlib import Path

import pytest

from feedops.llm import queries, queries_sql, shards
from feedops.llm.warc import read_warc, write_warc
from tests.helpers import (
    create_arrow_table,
    assert_same_rows,
    create_df,
    create_temp_dir,
    records,
    utc,
)
from tests.llm.corpora import documents, generate_text, run_sql, write_table

PAGES_SCHEMA = "page_id bigint, url string, html string"
SMALL_FILE_OPTIONS = {"file_bytes": 6_000, "shard_bytes": 40_000}


def generate_pages() -> list[tuple]:
    """Generate pages: a third are identical, and other duplicates are at or just below the revisit size."""
    bodies = {
        0: generate_text(0, 300),
        3: generate_text(0, 300),
        1: "é" * 500,
        2: "x" * 999,
    }
    return [
        (
            page_id,
            f"https://example.org/{page_id}",
            bodies.get(page_id % 6, generate_text(page_id, 300)),
        )
        for page_id in range(-20, 100)
    ]


def read_archive_files(folder: Path) -> dict[str, bytes]:
    return {file.name: file.read_bytes() for file in sorted(folder.glob("*.warc.gz"))}


def members(data: bytes) -> list[bytes]:
    decompressed = []
    while data:
        decompressor = zlib.decompressobj(wbits=31)
        decompressed.append(decompressor.decompress(data))
        data = decompressor.unused_data
    return decompressed


def test_round_trip_query_matches_reference_sql(as_if_large, sample):
    table = create_arrow_table(
        PAGES_SCHEMA, [*generate_pages(), (200, None, None), (201, "", "")]
    )
    for folder in (sample, write_table(create_temp_dir(as_if_large), "pages", table)):
        expected = run_sql(queries_sql.WARC_RECORDS, folder, "pages")
        assert_same_rows(queries.warc_round_trip(as_if_large, str(folder)), expected)


def test_files_are_sorted_rolled_by_compressed_size_and_listed_with_checksums(spark):
    folder = create_temp_dir(spark)
    manifest = write_warc(
        documents(spark, generate_pages(), PAGES_SCHEMA),
        str(folder),
        **SMALL_FILE_OPTIONS,
    )
    entries = records(manifest.orderBy("file"))
    files = read_archive_files(folder)

    assert [entry["file"] for entry in entries] == list(files)
    assert len(entries) > len({entry["shard"] for entry in entries}) > 1
    assert not list(folder.glob("*.tmp"))
    next_id = -20
    for entry, data in zip(entries, files.values()):
        assert entry["size"] == len(data) <= SMALL_FILE_OPTIONS["file_bytes"]
        assert entry["sha256"] == hashlib.sha256(data).hexdigest()
        assert entry["first_page_id"] == next_id
        next_id += len(members(data))
        assert entry["last_page_id"] == next_id - 1
    assert next_id == 100


def test_records_conform_to_warc_standard(spark):
    folder, html = create_temp_dir(spark), "é" * 600
    pages_df = create_df(
        spark,
        PAGES_SCHEMA,
        [(1, "https://example.org/a", html), (2, "https://example.org/b", html)],
    )
    write_warc(pages_df, str(folder), captured_at=utc("2024-01-15 09:30"))

    parsed = []
    for member in members(*read_archive_files(folder).values()):
        header, _, body = member.partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        block = body[: int(fields["Content-Length"])]
        assert (version, body) == ("WARC/1.1", block + b"\r\n\r\n")
        for name, data in (
            ("WARC-Block-Digest", block),
            ("WARC-Payload-Digest", html.encode()),
        ):
            assert (
                fields[name]
                == "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()
            )
        parsed.append((fields, block.partition(b"\r\n\r\n")[2]))

    (revisit, revisit_payload), (response, response_payload) = parsed
    assert (revisit["WARC-Type"], revisit_payload) == ("revisit", b"")
    assert (response["WARC-Type"], response_payload) == ("response", html.encode())
    assert revisit["WARC-Refers-To"] == response["WARC-Record-ID"]
    assert revisit["WARC-Refers-To-Target-URI"] == response["WARC-Target-URI"]
    assert response["WARC-Date"] == "2024-01-15T09:30:00Z"


def test_output_is_deterministic_across_partitioning_and_retries(spark, as_if_large):
    baseline_dir = create_temp_dir(spark)
    retry_dir = create_temp_dir(spark)
    rows = generate_pages()
    write_warc(
        create_df(spark, PAGES_SCHEMA, rows).coalesce(1),
        str(baseline_dir),
        **SMALL_FILE_OPTIONS,
    )
    # Simulate a crashed attempt that left one complete file and one partial file.
    name, data = next(iter(read_archive_files(baseline_dir).items()))
    (retry_dir / name).write_bytes(data)
    (retry_dir / "_crashed.tmp").write_bytes(data[:100])
    write_warc(
        create_df(as_if_large, PAGES_SCHEMA, rows[::-1]).repartition(7),
        str(retry_dir),
        **SMALL_FILE_OPTIONS,
    )

    assert read_archive_files(baseline_dir) == read_archive_files(retry_dir)
    assert read_warc(spark, str(retry_dir)).count() == len(rows)
    with pytest.raises(FileExistsError):
        write_warc(create_df(spark, PAGES_SCHEMA, rows), str(retry_dir))


def test_failed_write_leaves_no_partial_file(tmp_path):
    with pytest.raises(ZeroDivisionError), shards.PendingFile(
        f"file:{tmp_path}"
    ) as file:
        file.write(bytes(1 // 0))
    assert not list(tmp_path.iterdir())


def test_edge_case_pages_round_trip(spark):
    long_text = generate_text(1, 100_000)
    folder = str(create_temp_dir(spark))
    # The URL containing a WARC header simulates header injection.
    rows = [
        (None, None, long_text),
        (1, "a b\r\nWARC-Type: é", None),
        (2, "u", long_text),
        (2, "u", long_text),
    ]
    write_warc(
        documents(spark, [*rows, (2, "v", "\r\n\r\n")], PAGES_SCHEMA),
        folder,
        **SMALL_FILE_OPTIONS,
    )
    stored_df = read_warc(spark, folder)
    assert_same_rows(
        stored_df.select(
            "page_id", "url", "record_type", "refers_to", "payload_bytes", "payload"
        ),
        [
            (None, "about:blank", "revisit", 2, len(long_text), None),
            (1, "a%20b%0D%0AWARC-Type:%20%C3%A9", "response", None, 0, b""),
            (2, "u", "response", None, len(long_text), long_text.encode()),
            (2, "u", "revisit", 2, len(long_text), None),
            (2, "v", "response", None, 4, b"\r\n\r\n"),
        ],
    )
    assert stored_df.select("record_id").distinct().count() == 5


def test_empty_input_writes_empty_archive(spark):
    folder = create_temp_dir(spark)
    assert write_warc(create_df(spark, PAGES_SCHEMA, []), str(folder)).isEmpty()
    assert read_warc(spark, str(folder)).isEmpty() and not read_archive_files(folder)


def test_read_fails_on_digest_mismatch(spark):
    folder = create_temp_dir(spark)
    write_warc(create_df(spark, PAGES_SCHEMA, [(1, "u", "original")]), str(folder))
    ((name, data),) = read_archive_files(folder).items()
    # Simulate a corrupted payload.
    (folder / name).write_bytes(
        gzip.compress(gzip.decompress(data).replace(b"original", b"tampered"))
    )
    with pytest.raises(Exception, match="does not match its digest"):
        read_warc(spark, str(folder)).collect()
