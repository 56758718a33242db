import random

from feedops.llm import queries, queries_sql
from feedops.llm.line_dedup import drop_repeated_lines
from tests.helpers import (
    create_arrow_table,
    assert_same_rows,
    create_temp_dir,
    get_physical_plan,
)
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    documents,
    build_edge_case_rows,
    run_sql,
    write_table,
)

FOOTER = "Subscribe to our newsletter"


def test_query_matches_reference_sql_on_sample(spark, sample):
    expected = run_sql(queries_sql.LINE_DEDUP, sample, "documents")
    assert_same_rows(queries.line_dedup(spark, str(sample)), expected)
    assert sum(expected["n_dropped"].to_pylist()) > 0


def test_query_matches_reference_sql_on_boundary_cases(as_if_large):
    rng = random.Random(0)
    bodies = [
        "x" * 19,
        "x" * 20,
        "🙂" * 19,
        "🙂" * 20,
        "É" * 20,
        "é" * 20,
        "",
        FOOTER,
        f"É{FOOTER}",
    ]
    padding = ["", "", " ", "\t\x0b", "\x0c\r", "\xa0"]

    def generate_line() -> str:
        body = rng.choice([str, str.upper])(rng.choice(bodies))
        return rng.choice(padding) + body + rng.choice(padding)

    rows = [
        (doc_id, "\n".join(generate_line() for _ in range(doc_id % 5)))
        for doc_id in range(80)
    ]
    table = create_arrow_table(DOCUMENTS_SCHEMA, [*rows, (80, None)])
    data_dir = write_table(create_temp_dir(as_if_large), "documents", table)
    expected = run_sql(queries_sql.LINE_DEDUP, data_dir, "documents")
    assert_same_rows(queries.line_dedup(as_if_large, str(data_dir)), expected)


def test_last_document_keeps_all_occurrences_and_duplicate_rows_count_once(spark):
    infrequent_line = "Only two documents have this line"
    rows = [
        (None, f"{FOOTER}\nend"),
        (1, f"a\n {FOOTER.upper()}\r\n{infrequent_line}\n"),
        (1, f"a\n {FOOTER.upper()}\r\n{infrequent_line}\n"),
        (1, "same id\nother text"),
        (2, f"{FOOTER}\n{infrequent_line}\n{FOOTER}"),
    ]
    expected = [
        (None, "end", 2, 1),
        (1, f"a\n{infrequent_line}\n", 4, 1),
        (1, f"a\n{infrequent_line}\n", 4, 1),
        (1, "same id\nother text", 2, 0),
        (2, f"{FOOTER}\n{infrequent_line}\n{FOOTER}", 3, 0),
    ]
    deduped_df = drop_repeated_lines(documents(spark, rows))
    assert_same_rows(deduped_df, expected)
    assert "Python" not in get_physical_plan(
        deduped_df
    ) and "Arrow" not in get_physical_plan(deduped_df)


def test_drops_many_duplicate_lines_in_linear_time(spark):
    rows = [(1, "\n".join([FOOTER, "kept"] * 100_000)), (2, FOOTER), (3, FOOTER)]
    expected = [
        (1, "\n".join(["kept"] * 100_000), 200_000, 100_000),
        (2, "", 1, 1),
        (3, FOOTER, 1, 0),
    ]
    assert_same_rows(drop_repeated_lines(documents(spark, rows)), expected)


def test_edge_case_documents_keep_all_lines_and_empty_input_returns_no_rows(spark):
    expected = [
        (doc_id, text or "", (text or "").count("\n") + 1, 0)
        for doc_id, text in build_edge_case_rows()
    ]
    assert_same_rows(
        drop_repeated_lines(documents(spark, build_edge_case_rows())), expected
    )
    assert drop_repeated_lines(documents(spark, [])).isEmpty()
