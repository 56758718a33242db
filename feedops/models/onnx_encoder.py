"""Batch inference with a pretrained text-embedding model in ONNX format.

Executors need the optional packages `onnxruntime` and `tokenizers`.
"""

from collections.abc import Iterator
from functools import cached_property
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from feedops.functions.vectors import from_matrix

MODEL_FILES = ("model.onnx", "tokenizer.json")

# Limits the size of each file broadcast to the executors.
MAX_MODEL_BYTES = 1024**3


class OnnxEncoder:
    """Text encoder backed by `files` (`file_name`, `content`), which must include `MODEL_FILES`.

    If the model's first output is one vector per text, it is used as the embedding. Per-token
    outputs are mean-pooled and L2-normalized. Set `max_tokens` if the model has a maximum sequence
    length: longer texts are then split into windows and averaged instead of being truncated.
    """

    def __init__(
        self, files: DataFrame, max_tokens: int | None = None, batch_tokens: int = 8_192
    ):
        self.files = files.filter(col("file_name").isin(*MODEL_FILES))[
            "file_name", "content"
        ]
        self.max_tokens = max_tokens
        self._batch_tokens = batch_tokens

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, **options) -> "OnnxEncoder":
        files = spark.read.format("binaryFile").load(
            [f"{folder}/{name}" for name in MODEL_FILES]
        )
        return cls(files.select("_metadata.file_name", "content"), **options)

    def encode(self, texts: DataFrame) -> DataFrame:
        """Return an `embedding` for each non-null `text`, loading the model once per task."""
        contents = self._contents
        max_tokens = self.max_tokens
        batch_tokens = self._batch_tokens

        def embed_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            model = None
            for batch in filter(len, batches):
                model = model or _LoadedModel(contents.value, max_tokens)
                vectors = model.embed(batch["text"].to_pylist(), batch_tokens)
                yield batch.append_column("embedding", from_matrix(vectors))

        non_null_texts = texts.select("text").dropna()
        return non_null_texts.mapInArrow(
            embed_partition, "text string, embedding array<float>"
        )

    @cached_property
    def _contents(self) -> Broadcast:
        valid_files = self.files.filter(F.length("content") <= MAX_MODEL_BYTES).limit(
            len(MODEL_FILES)
        )
        contents = {name: bytes(content) for name, content in valid_files.collect()}
        if missing := [name for name in MODEL_FILES if name not in contents]:
            raise ValueError(
                f"no {' or '.join(missing)} of at most {MAX_MODEL_BYTES} bytes is given"
            )
        return self.files.sparkSession.sparkContext.broadcast(contents)


class _LoadedModel:
    def __init__(self, contents: dict[str, bytes], max_tokens: int | None):
        import onnxruntime
        import tokenizers

        self._tokenizer = tokenizers.Tokenizer.from_buffer(contents["tokenizer.json"])
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        if max_tokens:
            self._tokenizer.enable_truncation(max_tokens)
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        self._session = onnxruntime.InferenceSession(contents["model.onnx"], options)

    def embed(self, texts: list[str], batch_tokens: int) -> np.ndarray:
        """Embed `texts`, batching token windows by length to avoid padding overhead."""
        windows = sorted(
            (len(window), text_idx, window.ids)
            for text_idx, encoding in enumerate(
                self._tokenizer.encode_batch_fast(texts)
            )
            for window in (encoding, *encoding.overflowing)
        )
        parts_by_text = [[] for _ in texts]
        for length, bucket in groupby(windows, lambda window: window[0]):
            for batch in batched(bucket, max(batch_tokens // (length + 1), 1)):
                _, text_indices, ids = zip(*batch)
                outputs = self._run(np.array(ids, np.int64))
                is_pooled = outputs.ndim == 2
                for text_idx, output in zip(text_indices, outputs):
                    parts_by_text[text_idx].append(
                        (length, output if is_pooled else output.mean(axis=0))
                    )
        vectors = [
            (
                parts[0][1]
                if is_pooled and len(parts) == 1
                else _normalized_weighted_sum(parts)
            )
            for parts in parts_by_text
        ]
        return np.array(vectors, np.float32)

    def _run(self, ids: np.ndarray) -> np.ndarray:
        # The model needs at least one position, so pad empty sequences with one masked token.
        pad_width = ((0, 0), (0, int(ids.size == 0)))
        ids, mask = np.pad(ids, pad_width), np.pad(np.ones_like(ids), pad_width)
        inputs = {
            "input_ids": ids,
            "attention_mask": mask,
            "token_type_ids": np.zeros_like(ids),
        }
        input_feed = {
            node.name: inputs[node.name] for node in self._session.get_inputs()
        }
        return self._session.run(None, input_feed)[0]


def _normalized_weighted_sum(
    weighted_vectors: list[tuple[int, np.ndarray]],
) -> np.ndarray:
    """Return the L2-normalized weighted sum of the vectors. A zero sum is returned unchanged."""
    total = sum(
        weight * vector.astype(np.float64) for weight, vector in weighted_vectors
    )
    return total / (np.linalg.norm(total) or 1)
