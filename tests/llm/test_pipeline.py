from itertools import accumulate

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import concat, lit, unhex

import corpus_pipeline
from feedops.execution import materialize
from feedops.llm.queries import read_table
from tests.helpers import assert_same_rows, create_temp_dir, records
from tests.llm.corpora import read_rows, write_table


def write_pipeline_inputs(spark, sample, rows: list[dict]):
    schema = pq.read_schema(sample / "documents.parquet")
    input_dir = write_table(
        create_temp_dir(spark), "documents", pa.Table.from_pylist(rows, schema)
    )
    return write_table(
        input_dir, "benchmark", pq.read_table(sample / "benchmark.parquet")
    )


def test_each_stage_transforms_previous_stage_output(spark, sample):
    rows, benchmark_text = (
        read_rows(sample, "documents"),
        read_rows(sample, "benchmark")[0]["text"],
    )
    for row in rows[::3]:
        row["source"] = "hot"
    # Add synthetic rows: two without letters, a near-duplicate and a benchmark leak.
    synthetic_texts = [
        None,
        "12 34",
        rows[2]["text"].replace(" ", "  "),
        benchmark_text,
    ]
    rows += [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in enumerate(synthetic_texts, 10_000)
    ]
    input_dir = write_pipeline_inputs(spark, sample, rows)
    output_dir = create_temp_dir(spark)

    docs = spark.read.parquet(str(input_dir / "documents.parquet"))
    input_dtypes, stage_outputs = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, str(input_dir)).write.parquet(str(output_dir / name))
        docs = spark.read.parquet(str(output_dir / name))
        stage_outputs.append(pq.read_table(output_dir / name).to_pylist())
    known_lang_ids, deduped_ids, clean_ids, mixed_ids, tokenized_ids = (
        [row["doc_id"] for row in output] for output in stage_outputs
    )

    assert {row["doc_id"] for row in rows} - set(known_lang_ids) == {10_000, 10_001}
    assert 10_002 in set(known_lang_ids) - set(deduped_ids) and len(
        deduped_ids
    ) > 0.85 * len(known_lang_ids)
    assert 10_003 in set(deduped_ids) - set(clean_ids) and len(clean_ids) > 0.95 * len(
        deduped_ids
    )
    assert set(mixed_ids) < set(clean_ids)
    assert sum(row["source"] == "hot" for row in stage_outputs[3]) < 0.2 * len(
        mixed_ids
    )

    sorted_rows = sorted(records(docs), key=lambda row: row["start"])
    expected_offsets = accumulate(
        (row["n_tokens"] for row in sorted_rows[:-1]), initial=0
    )
    assert [row["doc_id"] for row in sorted_rows] == mixed_ids != sorted(tokenized_ids)
    assert [row["start"] for row in sorted_rows] == list(expected_offsets)
    assert_same_rows(corpus_pipeline.run(spark, str(input_dir)), docs)


def test_handles_duplicate_rows_and_nulls_in_every_column(as_if_large, sample):
    first, second = read_rows(sample, "documents")[:2]
    input_dir = write_pipeline_inputs(
        as_if_large, sample, [first, first, {"text": second["text"]}, {}]
    )
    result_df = corpus_pipeline.run(as_if_large, str(input_dir))
    assert_same_rows(result_df.select("doc_id"), [(first["doc_id"],), (None,)])


def test_all_stages_handle_invalid_utf8(spark, sample):
    # Append an invalid UTF-8 byte to simulate corrupt text.
    corrupt_text = concat("text", unhex(lit("ff")).cast("string"))
    docs = read_table(spark, str(sample), "documents").filter("doc_id = 0")
    docs = docs.withColumn("text", corrupt_text)
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, str(sample)))
    assert_same_rows(docs.select("doc_id", "start"), [(0, 0)])


def test_empty_input_returns_no_tokens(spark, sample):
    result_df = corpus_pipeline.run(
        spark, str(write_pipeline_inputs(spark, sample, []))
    )
    assert (
        result_df.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
        and result_df.isEmpty()
    )
