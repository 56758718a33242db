"""Embedding tests using the sample dataset's model and a synthetic character-level model."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from feedops import schemas
from feedops.functions.times import DAY_SECONDS, to_epoch_seconds
from feedops.jobs.collection import embed_new_texts
from feedops.models.onnx_encoder import OnnxEncoder
from feedops.queries import news, news_sql, search
from feedops.queries.calendar import NOW
from feedops.sources.warehouse import Warehouse
from tests.awkward_tables import write_tables
from tests.helpers import (
    assert_same_rows,
    create_df,
    create_temp_dir,
    records,
    run_sql,
    to_sorted_tuples,
)
from tests.test_cli import run_cli
from tests.test_news_jobs import TABLES

onnxruntime = pytest.importorskip("onnxruntime")
tokenizers = pytest.importorskip("tokenizers")

parametrize_all_datasets = pytest.mark.parametrize(
    "tables", ["sample", "awkward", "empty"]
)

VOCABULARY = {"?": 0, "温": 1, "泉": 2}
TOKEN_VECTORS = np.array([[9, 9, 9], [3, 0, 0], [0, 4, 0]], dtype=np.float32)


def encode_protobuf_message(*fields):
    """Encode (field number, value) pairs as a protobuf message. Values are int, str or bytes."""

    def encode_varint(value):
        return (
            bytes([value])
            if value < 128
            else bytes([value % 128 + 128]) + encode_varint(value // 128)
        )

    def encode_field(field_number, value):
        if isinstance(value, int):
            return encode_varint(field_number * 8) + encode_varint(value)
        payload = value.encode() if isinstance(value, str) else value
        return (
            encode_varint(field_number * 8 + 2) + encode_varint(len(payload)) + payload
        )

    return b"".join(encode_field(*field) for field in fields)


def write_model(folder):
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel(VOCABULARY, unk_token="?")
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Split(
        tokenizers.Regex("."), "isolated"
    )
    tokenizer.save(str(folder / "tokenizer.json"))

    def encode_value_info(name, element_type):
        return encode_protobuf_message(
            (1, name),
            (
                2,
                encode_protobuf_message(
                    (1, encode_protobuf_message((1, element_type)))
                ),
            ),
        )

    float32, int64 = 1, 7
    gather_node = encode_protobuf_message(
        (1, "table"), (1, "input_ids"), (2, "vectors"), (4, "Gather")
    )
    embedding_table = encode_protobuf_message(
        (1, 3), (1, 3), (2, float32), (8, "table"), (9, TOKEN_VECTORS.tobytes())
    )
    io_fields = (11, encode_value_info("input_ids", int64)), (
        12,
        encode_value_info("vectors", float32),
    )
    graph = encode_protobuf_message(
        (1, gather_node), (2, "lookup"), (5, embedding_table), *io_fields
    )
    (folder / "model.onnx").write_bytes(
        encode_protobuf_message(
            (1, 8), (7, graph), (8, encode_protobuf_message((2, 13)))
        )
    )


def test_pretrained_model_embeds_each_text_once_without_truncation(spark):
    folder = create_temp_dir(spark)
    warehouse = Warehouse.scratch(spark)
    write_model(folder)
    encoder = OnnxEncoder.from_folder(spark, str(folder), max_tokens=3, batch_tokens=8)

    def embed(*texts):
        df = create_df(spark, "text string", [(text,) for text in texts])
        return embed_new_texts(warehouse, df, encoder)["embedded_texts"]

    assert embed("温", "温", "温温温温泉泉泉泉", "", None) == 3
    assert embed("温", "泉") == 1
    expected = [("", [0.0, 0.0, 0.0]), ("温", [1.0, 0.0, 0.0]), ("泉", [0.0, 1.0, 0.0])]
    expected.append(("温温温温泉泉泉泉", np.float32([0.6, 0.8, 0]).tolist()))
    assert_same_rows(warehouse.read("text_vectors"), expected)


def read_model_files(dataset_dir):
    return dict(
        to_sorted_tuples(pq.read_table(dataset_dir / "embedding_model.parquet"))
    )


def write_tables_with_model(spark, folders, dataset_name):
    """Return a folder of symlinks to the given dataset's tables and the sample dataset's model."""
    folder = create_temp_dir(spark)
    for name in schemas.INPUTS:
        source_dir = folders["sample" if name == "embedding_model" else dataset_name]
        (folder / f"{name}.parquet").symlink_to(source_dir / f"{name}.parquet")
    return folder


def compute_reference_embeddings(dataset_dir, texts):
    """Compute expected embeddings by running the model on each text without batching."""
    files, vectors = read_model_files(dataset_dir), []
    tokenizer = tokenizers.Tokenizer.from_buffer(files["tokenizer.json"])
    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = 1
    model = onnxruntime.InferenceSession(files["model.onnx"], options)
    for text in texts:
        ids = np.array([tokenizer.encode(text).ids])
        vectors.append(
            model.run(None, {"input_ids": ids, "attention_mask": np.ones_like(ids)})[0][
                0
            ]
        )
    return np.array(vectors, np.float64)


@parametrize_all_datasets
def test_embeds_every_distinct_title_and_search_text(spark, folders, tables):
    folder = write_tables_with_model(spark, folders, tables)
    actual = news.embed_texts_with_model(spark, str(folder)).toArrow()
    assert_same_rows(actual.select(["text"]), run_sql(news_sql.TEXTS_TO_EMBED, folder))
    expected = compute_reference_embeddings(folder, actual["text"].to_pylist())
    assert np.allclose(actual["embedding"].to_pylist(), expected, atol=1e-6)


@parametrize_all_datasets
def test_collection_contains_input_and_new_headlines_with_embeddings(
    plain, folders, tables
):
    folder = write_tables_with_model(plain, folders, tables)
    actual = news.headlines_to_collection(plain, str(folder)).toArrow()
    assert_same_rows(
        actual.drop_columns("embedding"), run_sql(news_sql.EMBEDDED_HEADLINES, folder)
    )
    expected = compute_reference_embeddings(folder, actual["title"].to_pylist())
    assert np.allclose(actual["embedding"].to_pylist(), expected, atol=1e-6)


@parametrize_all_datasets
def test_free_text_search_matches_brute_force(spark, folders, tables):
    folder = write_tables_with_model(spark, folders, tables)
    expected = []
    articles = [
        row
        for row in records(run_sql(news_sql.EMBEDDED_HEADLINES, folder))
        if row["run"] == 1
    ]
    requests = records(run_sql("FROM search_requests WHERE query IS NOT NULL", folder))
    article_vectors = compute_reference_embeddings(
        folder, [article["title"] for article in articles]
    )
    for request, query_vector in zip(
        requests,
        compute_reference_embeddings(folder, [row["query"] for row in requests]),
    ):
        n, days = (
            3 if request[name] is None else request[name]
            for name in ("n", "n_days_ago")
        )
        ranked = sorted(
            (distance, article["url"], article["title"])
            for distance, article in zip(
                np.square(article_vectors - query_vector).sum(axis=1), articles
            )
            if article["published_epoch"] > to_epoch_seconds(NOW) - days * DAY_SECONDS
        )
        for rank, (distance, *article) in enumerate(ranked[: max(n, 0)], 1):
            expected.append((request["request_id"], rank, *article, distance))
    assert_same_rows(search.news_free_text_search(spark, str(folder)), expected)


def test_search_works_without_precomputed_title_or_term_vectors(spark, sample):
    folder = write_tables(create_temp_dir(spark), TABLES)
    warehouse = Warehouse.scratch(spark)
    for name, content in read_model_files(sample).items():
        (folder / name).write_bytes(content)
    target_args = f"--schema {warehouse.schema} --now 2024-01-15"
    source_args = f"--input {folder}"
    for task in ("news", "vectors"):
        run_cli(
            spark,
            f"run --task {task} {target_args} {source_args} --landing {folder} --model {folder}",
        )
    run_cli(spark, f"publish-model {target_args} {source_args} --model {folder}")
    run_cli(spark, f"search 'ＮＯ Vector' -n 1 {target_args} --output {folder}/hits")
    assert spark.read.parquet(f"{folder}/hits").first().hit_urls == ["u/lost"]


def test_rejects_model_with_missing_files(spark):
    encoder = OnnxEncoder(
        create_df(spark, schemas.INPUTS["embedding_model"], [("model.onnx", b"")])
    )
    with pytest.raises(ValueError, match="no tokenizer.json"):
        encoder.encode(create_df(spark, "text string", []))
