import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, isnull, lit

from feedops.llm import queries
from feedops.llm.convnet import ConvNet, softmax
from feedops.llm.language import LanguageIdentifier
from feedops.llm.toxicity import Calibration, ToxicityClassifier
from feedops.llm.word_network import HashedTexts, WordNetwork
from tests.helpers import assert_same_rows, create_df, records, to_sorted_tuples
from tests.llm.corpora import documents, build_edge_case_rows, generate_text, read_rows

LABELLED_DOCS_SCHEMA = "doc_id bigint, text string, lang string"
LABELS_SCHEMA = "doc_id bigint, toxic int"
LATIN_TO_GREEK = str.maketrans("abcdefghijklmnop", "αβγδεζηθικλμνξοπ")

# Synthetic placeholder for a toxic word.
TOXIC_WORD = "zxqwyvut"


def is_in_fold(doc_id: int, fold: int, num_folds: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % num_folds == fold


def build_bilingual_rows() -> list[tuple]:
    latin = [(doc_id, generate_text(doc_id, 60), "la") for doc_id in range(100, 130)]
    return latin + [
        (doc_id + 100, text.translate(LATIN_TO_GREEK), "el")
        for doc_id, text, _ in latin[:5]
    ]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ConvNet(9, 3, (1, 2, 3), 2, rng, dimensions=4, window=4)
    param_names = ["embedding", "filters", "head", "bias"]
    for name in param_names:
        setattr(network, name, getattr(network, name).astype(np.float64))
    windows = network.cut(
        rng.integers(1, 9, (17, 2)), np.array([0, 11, 11]), np.array([11, 11, 17])
    )
    labels = np.array([2, 0, 1])

    def compute_loss() -> float:
        pooled = np.maximum.reduceat(network.features(windows), windows.firsts)
        return -np.log(softmax(network.logits(pooled))[np.arange(3), labels]).mean()

    for name, gradient in zip(param_names, network.gradients(windows, labels)):
        weights = getattr(network, name)
        loss_before = compute_loss()
        delta = (
            1e-7 * rng.normal(size=weights.shape) * ((weights != 0) | (name == "bias"))
        )
        weights += delta
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_language_id_is_accurate_on_held_out_documents(spark, sample):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(sample, "documents")}
    rows = records(queries.language_id(spark, str(sample)))
    assert sorted(row["doc_id"] for row in rows) == sorted(labels)
    assert all(row["held_out"] == is_in_fold(row["doc_id"], 1, 3) for row in rows)
    assert all(0 <= row["score"] <= 1 for row in rows)
    is_correct = [
        row["lang_pred"] == labels[row["doc_id"]] for row in rows if row["held_out"]
    ]
    assert np.mean(is_correct) > 0.98


def test_language_id_uses_full_text_and_rejects_texts_without_letters(spark):
    unlabelled_rows = [(doc_id, text, None) for doc_id, text in build_edge_case_rows()]
    train_rows = [
        *build_bilingual_rows(),
        *unlabelled_rows,
        (0, None, "xx"),
        (0, "123", "xx"),
    ]
    model = LanguageIdentifier.train(
        documents(spark, train_rows, LABELLED_DOCS_SCHEMA), steps=60
    )
    mostly_greek = f"{generate_text(1, 2_000)} {generate_text(2, 30_000).translate(LATIN_TO_GREEK)}"
    docs = documents(
        spark,
        [
            *build_edge_case_rows(),
            (10, mostly_greek),
            (11, "12 + 3 = 🙂"),
            (12, "ΑΒΓΔ ΕΖΗΘ"),
        ],
    )
    predictions = records(model.identify(docs))
    actual = {row["doc_id"]: (row["lang_pred"], row["score"]) for row in predictions}

    assert model.languages == ["el", "la"]
    assert [actual[doc_id] for doc_id in (1, 2, 3, 11)] == [("und", 0.0)] * 4
    assert [actual[doc_id][0] for doc_id in (4, None, 2**63 - 1, 10, 12)] == [
        "la"
    ] * 3 + ["el"] * 2
    # The row with the smallest id mostly uses scripts absent from the labelled training data.
    is_rejected = col("doc_id").isin(1, 2, 3, 11, -(2**63))
    assert_same_rows(model.accepted(docs), docs.filter(~is_rejected | isnull("doc_id")))


def test_accepts_mixed_known_languages_and_rejects_unknown_scripts(spark, sample):
    model = LanguageIdentifier.train(
        queries.read_table(spark, str(sample), "documents")
    )
    text_by_lang = {
        row["lang"]: row["text"][:300] for row in read_rows(sample, "documents")
    }
    texts = [
        " ".join(text_by_lang.values()),
        "Это написано на другом языке.",
        "これは別の言語で書かれています。",
    ]
    accepted_df = model.accepted(documents(spark, list(enumerate(texts))))
    assert to_sorted_tuples(accepted_df.select("doc_id")) == [(0,)]


def test_language_is_undetermined_without_training_labels(spark):
    model = LanguageIdentifier.train(documents(spark, [], LABELLED_DOCS_SCHEMA))
    predictions_df = model.identify(documents(spark, [(1, "words")]))
    assert to_sorted_tuples(predictions_df.select("lang_pred", "score")) == [
        ("und", 0.0)
    ]
    assert model.identify(documents(spark, [])).isEmpty()


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(spark, sample):
    data_dir = sample.with_name("sf0.1")
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(data_dir, "labels")}
    rows = records(queries.toxicity_scores(spark, str(data_dir)))
    assert len(rows) == len(read_rows(data_dir, "documents"))
    assert all(row["held_out"] == is_in_fold(row["doc_id"], 0, 5) for row in rows)
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in rows
    )

    def compute_positive_rate(label: int) -> float:
        eval_rows = (
            row
            for row in rows
            if row["held_out"] and labels.get(row["doc_id"]) == label
        )
        return np.mean([row["predicted"] for row in eval_rows])

    assert compute_positive_rate(1) > 0.85 and compute_positive_rate(0) < 0.02


def test_toxicity_score_depends_only_on_full_text(spark):
    rng = random.Random(0)
    vocabulary = generate_text(0, 50).split()

    def build_text(num_words: int, *extra_words: str) -> str:
        return " ".join([*rng.choices(vocabulary, k=num_words), *extra_words])

    rows = [
        (doc_id, build_text(30, *[TOXIC_WORD][: doc_id % 2]), "la")
        for doc_id in range(100, 220)
    ]
    rows += [(doc_id, text, None) for doc_id, text in build_edge_case_rows()]
    labels = [(doc_id, doc_id % 2) for doc_id in range(100, 220)]
    labels += [
        (None, 1),
        (1, 0),
        (2, None),
        (4, 0),
        (4, 0),
        (101, 0),
        (2**63 - 1, 0),
        (999, 1),
    ]
    model = ToxicityClassifier.train(
        documents(spark, rows, LABELLED_DOCS_SCHEMA),
        create_df(spark, LABELS_SCHEMA, labels),
    )

    toxic_text = build_text(80_000, f"{TOXIC_WORD.upper()}S!")
    eval_rows = [
        (10, toxic_text, "la"),
        (11, toxic_text, "el"),
        (12, build_text(300), None),
        *rows[120:],
    ]
    predictions = records(
        model.score(documents(spark, eval_rows, LABELLED_DOCS_SCHEMA))
    )
    scores = {row["doc_id"]: row["score"] for row in predictions}
    assert len(predictions) == len(eval_rows)
    assert {row["doc_id"] for row in predictions if row["predicted"]} == {10, 11}
    assert scores[10] == pytest.approx(scores[11]) and scores[1] == scores[2]


def test_learns_rare_toxic_word_among_many_common_words():
    common_texts = [generate_text(seed, 500) for seed in range(40)]
    toxic_texts = [
        f"{generate_text(seed, 20)} {TOXIC_WORD}" for seed in range(100, 104)
    ]
    texts = HashedTexts.of(pa.array(common_texts * 10 + toxic_texts))
    labels = np.repeat(
        [0, 1], [len(common_texts) * 5, len(common_texts) * 5 + len(toxic_texts)]
    )
    model = WordNetwork.train(texts, labels, steps=20, seed=0)
    assert np.isin(
        HashedTexts.of(pa.array([TOXIC_WORD, *common_texts])).buckets, model.buckets
    ).all()
    clean_margin, toxic_margin = model.margins(
        pa.array(["so very true", f"so very {TOXIC_WORD}"])
    )
    assert toxic_margin > clean_margin


def test_thresholds_are_calibrated_on_labelled_texts_outside_training_sample(
    as_if_large,
):
    rng = random.Random(0)
    vocabulary = generate_text(0, 50).split()

    def build_text(num_words: int, *extra_words: str) -> str:
        return " ".join([*rng.choices(vocabulary, k=num_words), *extra_words])

    short_rows = [
        (doc_id, build_text(30, *[TOXIC_WORD][: doc_id % 2]), "la")
        for doc_id in range(80)
    ]
    long_rows = [
        (doc_id, build_text(200, TOXIC_WORD), "la") for doc_id in range(100, 900)
    ]
    docs = documents(as_if_large, short_rows + long_rows, LABELLED_DOCS_SCHEMA)

    def count_flagged_long_docs(long_doc_label: int) -> int:
        labels = [(doc_id, doc_id % 2) for doc_id, _, _ in short_rows]
        labels += [(doc_id, long_doc_label) for doc_id, _, _ in long_rows]
        labels = create_df(as_if_large, LABELS_SCHEMA, labels)
        model = ToxicityClassifier.train(docs, labels, max_example_bytes=500, steps=40)
        return model.score(docs.filter("doc_id >= 100")).filter("predicted = 1").count()

    assert (count_flagged_long_docs(1), count_flagged_long_docs(0)) == (
        len(long_rows),
        0,
    )


@pytest.mark.parametrize("label", [0, 1, None])
def test_scores_are_constant_with_single_class_or_null_labels(spark, label):
    docs = documents(spark, build_bilingual_rows(), LABELLED_DOCS_SCHEMA)
    model = ToxicityClassifier.train(
        docs, docs.select("doc_id", lit(label).alias("toxic"))
    )
    ((score, predicted),) = to_sorted_tuples(
        model.score(docs).select("score", "predicted").distinct()
    )
    assert 0 <= score <= 1 and predicted == (label or 0)
    assert model.score(docs.limit(0)).isEmpty()


def test_calibration_fits_per_language_thresholds_with_global_fallback():
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 2, 2_000)
    languages = rng.choice(["de", "fr"], 2_000)
    margins = rng.normal(size=2_000) + 4 * labels + np.where(languages == "de", 3, 0)
    calibration = Calibration.fit(margins, languages, labels, np.ones(2_000))
    assert calibration.thresholds == pytest.approx({"de": 5, "fr": 2}, abs=0.5)
    scores = calibration.scores(np.full(3, 3.5), np.array(["de", "xx", "fr"]))
    assert scores[0] < 0.1 < scores[1] < 0.9 < scores[2]


def test_threshold_falls_between_separable_classes_with_large_sample_weights():
    margins = np.array([-6, 2.0, 2.4, 9])
    labels = np.array([0, 0, 1, 1])
    calibration = Calibration.fit(
        margins, np.full(4, "de"), labels, np.array([1e9, 1e4, 1e4, 1e8])
    )
    assert 2.0 < calibration.thresholds["de"] < 2.4
