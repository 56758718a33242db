import textwrap
from collections import defaultdict

from feedops.llm import queries
from feedops.llm.license_texts import RIGHTS_RESERVED, iter_license_texts
from feedops.llm.licenses import normalize_lines, find_license_matches, scan_licenses
from tests.helpers import assert_same_rows, create_df
from tests.llm.corpora import documents, build_edge_case_rows, generate_text, read_rows

SAMPLE_NOTICES = {
    "All rights reserved.": RIGHTS_RESERVED,
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
}


def get_license_text(license_id: str) -> str:
    return next(text for name, text in iter_license_texts() if name == license_id)


def test_normalized_text_maps_to_exactly_one_license():
    ids_by_text = defaultdict(set)
    for license_id, text in iter_license_texts():
        ids_by_text["".join(normalize_lines(text))].add(license_id)
    assert {len(license_ids) for license_ids in ids_by_text.values()} == {1}


def test_query_finds_expected_notices_in_sample(spark, sample):
    def find_licenses(text: str) -> list[str]:
        return sorted(
            {
                SAMPLE_NOTICES[line]
                for line in text.split("\n")
                if line in SAMPLE_NOTICES
            }
        )

    expected = [
        (row["doc_id"], find_licenses(row["text"]))
        for row in read_rows(sample, "documents")
    ]
    assert_same_rows(
        queries.license_scan(spark, str(sample)).drop("is_license_text"), expected
    )
    assert any(licenses for _, licenses in expected)


def test_full_text_match_ignores_formatting_but_rejects_modified_terms(as_if_large):
    # The copyright holders and modified terms are fictional.
    mit = get_license_text("MIT")
    bsd = get_license_text("BSD-3-Clause")
    spelling_variant = mit.replace("sublicense", "sub-licence")
    comment_block = textwrap.indent(
        textwrap.fill(mit.upper().replace('"', "“"), 60), " * "
    )
    rows = [
        (1, f"MIT Licence\n\nCopyright (c) 2024 Example\n{spelling_variant}"),
        (2, f"/*\n * © Example Ltd\n{comment_block}\n */"),
        (
            3,
            f"Copyright 1999-2024, Example\nAll rights reserved.\n{bsd.replace('1.', '(a)')}",
        ),
        (
            4,
            get_license_text("BSD-2-Clause")
            .replace(" and ", " & ")
            .replace("\n", "\r\n"),
        ),
        (5, mit.replace("free of charge", "for a fee")),
        (6, "We wonder whether this is released under the MIT License."),
        (7, "Not licensed under CC BY 4.0."),
    ]
    expected = [
        (1, ["MIT"]),
        (2, ["MIT"]),
        (3, ["BSD-3-Clause"]),
        (4, ["BSD-2-Clause"]),
    ]
    expected = [(*row, True) for row in expected] + [
        (doc_id, [], False) for doc_id in (5, 6, 7)
    ]
    assert_same_rows(scan_licenses(documents(as_if_large, rows)), expected)


def test_finds_embedded_notices_with_line_numbers(spark):
    header = textwrap.indent(get_license_text("MPL-2.0").strip(), "# ")
    text = f"{header}\n\n{generate_text(1, 50_000)}\n// SPDX-License-Identifier: GPL-2.0\nLicence: GPLv3"
    assert_same_rows(
        find_license_matches(documents(spark, [(1, text)])),
        [
            (1, "paragraph", 1, "MPL-2.0"),
            (1, "line", 5, "GPL-2.0"),
            (1, "line", 6, "GPL-3.0"),
        ],
    )


def test_custom_catalog_replaces_builtin_catalog(spark):
    catalog_rows = [
        ("Own", "Do as you like."),
        ("Own", "do as you like"),
        ("Void", None),
        (None, "x"),
    ]
    docs = documents(
        spark,
        [(None, "DO AS YOU LIKE!"), (2, get_license_text("MIT")), (3, "x"), (4, "")],
    )
    result_df = scan_licenses(
        docs, create_df(spark, "license string, text string", catalog_rows)
    )
    assert_same_rows(
        result_df,
        [(None, ["Own"], True), (2, [], False), (3, [], False), (4, [], False)],
    )


def test_edge_case_documents_have_no_license_and_empty_input_returns_no_rows(spark):
    expected = [(doc_id, [], False) for doc_id, _ in build_edge_case_rows()]
    assert_same_rows(scan_licenses(documents(spark, build_edge_case_rows())), expected)
    assert scan_licenses(documents(spark, [])).isEmpty()
