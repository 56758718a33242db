import re

from feedops.llm import queries
from feedops.llm.decontamination import Decontaminator
from tests.helpers import assert_same_rows, create_df, to_sorted_tuples
from tests.llm.corpora import documents, build_edge_case_rows, generate_text, read_rows

BENCHMARK_SCHEMA = "item_id bigint, text string"

# The question and all its variants are synthetic.
QUESTION_TEMPLATE = (
    "{0} walks {1} {2} to school and {3} walks {4} {5} to the same school. "
    "How much farther does {6} walk than {7} if {8} always covers {9} {10} each day?"
)


def format_question(
    name_a="Alice", dist_a="3", name_b="Bob", dist_b="2", unit="miles"
) -> str:
    return QUESTION_TEMPLATE.format(
        name_a, dist_a, unit, name_b, dist_b, unit, name_a, name_b, name_a, dist_a, unit
    )


def find_leaks(spark, texts: list[str], items: list[str | None]) -> list[tuple]:
    docs = documents(spark, list(enumerate(texts)))
    return to_sorted_tuples(
        Decontaminator().leaks(
            docs, create_df(spark, BENCHMARK_SCHEMA, list(enumerate(items)))
        )
    )


def test_query_flags_exactly_the_documents_containing_benchmark_items(spark, sample):
    def normalize(text: str) -> str:
        return f" {' '.join(re.findall(r'[^\W_]+', text.casefold()))} "

    items = [normalize(item["text"]) for item in read_rows(sample, "benchmark")]
    texts = {
        row["doc_id"]: normalize(row["text"]) for row in read_rows(sample, "documents")
    }
    match_counts = {
        doc_id: sum(item in text for item in items) for doc_id, text in texts.items()
    }
    report_df = queries.benchmark_leaks(spark, str(sample)).select(
        "doc_id", "contaminated", "n_items"
    )
    assert_same_rows(
        report_df,
        [(doc_id, count > 0, count) for doc_id, count in match_counts.items()],
    )
    assert any(match_counts.values())


def test_detects_leaks_regardless_of_case_spacing_and_slot_values(as_if_large):
    texts = [
        f"{generate_text(1, 60_000)} {format_question()}",
        format_question().upper().replace(" ", " ***\n"),
        format_question().lower().replace(" ", "\xa0"),
        format_question("Zoë", "1,250.5", "Kenji", "seven", "km"),
        f"{format_question('Ana', '8')} {format_question('Ben', '9')}",
    ]
    expected = [(doc_id, 0, 1.0, doc_id >= 3) for doc_id in range(len(texts))]
    assert find_leaks(as_if_large, texts, [format_question()]) == expected


def test_template_with_inconsistent_slot_values_does_not_match(spark):
    swapped_names = QUESTION_TEMPLATE.format(
        "Ana", 8, "km", "Ben", 5, "km", "Ben", "Ana", "Ana", 8, "km"
    )
    changed_number = QUESTION_TEMPLATE.format(
        "Ana", 8, "km", "Ben", 5, "km", "Ana", "Ben", "Ana", 6, "km"
    )
    mixed_units = QUESTION_TEMPLATE.format(
        "Ana", 8, "km", "Ben", 5, "feet", "Ana", "Ben", "Ana", 8, "km"
    )
    texts = [
        swapped_names,
        changed_number,
        mixed_units,
        format_question("Ana", "8", "Ana", "5", "km"),
    ]
    assert find_leaks(spark, texts, [format_question()]) == []


def test_detects_slot_heavy_questions_and_validates_every_slot(spark):
    # The question and its variants are synthetic.
    item = "Tom drives 60 km in 2 hours. Ann drives 90 km in 3 hours. Who is faster?"
    variant = "Bob drives 80 km in 4 hours. Eve drives 50 km in 5 hours. Who is faster?"
    texts = [variant, f"{generate_text(1, 50)} {variant} {generate_text(2, 50)}"]
    texts += [variant.replace("Eve", "Bob"), variant.replace("80 km", "80 miles")]
    assert find_leaks(spark, texts, [item]) == [(0, 0, 1.0, True), (1, 0, 1.0, True)]


def test_matches_long_slot_sequences_regardless_of_literal_positions(spark):
    def build_text(offset: int, template: str = "{} merged with {} gives {}") -> str:
        sequences = (
            range(start, start + 15) for start in (offset, offset + 20, offset + 40)
        )
        return template.format(
            *(" ".join(map(str, sequence)) for sequence in sequences)
        )

    texts = [
        build_text(300),
        f"7 8 {build_text(400)} 9 apples",
        build_text(300, "{} paid for {} of {}"),
    ]
    assert find_leaks(spark, texts, [build_text(200)]) == [
        (0, 0, 1.0, True),
        (1, 0, 1.0, True),
    ]


def test_detects_long_passages_and_edited_copies_but_ignores_short_overlaps(spark):
    words = generate_text(1, 40).split()
    edited = [word if index % 10 else "other words" for index, word in enumerate(words)]
    texts = [" ".join(passage) for passage in (words[5:18], edited, words[5:17])]
    assert find_leaks(spark, texts, [" ".join(words)]) == [
        (0, 0, 13 / 40, False),
        (1, 0, 0.9, False),
    ]


def test_short_items_require_full_match_and_numeric_items_require_same_values(spark):
    items = ["who painted this wall", "yes it is", None, "", "2 3 5 7 11 13 17 19"]
    texts = [
        "so, who painted this wall?",
        "yes it is",
        "1 2 3 4 5 6 7 8",
        "2, 3, 5, 7, 11, 13, 17, 19",
    ]
    texts += ["who painted", "this wall"]
    assert find_leaks(spark, texts, items) == [(0, 0, 1.0, False), (3, 4, 1.0, False)]


def test_edge_case_documents_are_reported_per_row_and_removed_by_id(spark):
    docs = documents(spark, build_edge_case_rows())
    items = [
        (7, generate_text(4, 30)),
        (7, generate_text(4, 30)),
        (8, generate_text(4, 30)),
        (None, generate_text(6, 30)),
    ]
    benchmark_df = documents(spark, items, BENCHMARK_SCHEMA)
    leaks_by_id = {4: (True, 2, 7, 1.0, False), None: (True, 1, None, 1.0, False)}
    expected = [
        (doc_id, *leaks_by_id.get(doc_id, (False, 0, None, None, None)))
        for doc_id, _ in build_edge_case_rows()
    ]
    assert_same_rows(Decontaminator().report(docs, benchmark_df), expected)

    cleaned_df = Decontaminator().clean(docs, benchmark_df)
    assert cleaned_df.columns == docs.columns
    assert_same_rows(
        cleaned_df.select("doc_id", "text"),
        [r for r in build_edge_case_rows() if r[0] not in leaks_by_id],
    )


def test_empty_inputs_return_no_leaks(spark):
    assert (
        find_leaks(spark, [], [format_question()])
        == find_leaks(spark, [format_question()], [])
        == []
    )
