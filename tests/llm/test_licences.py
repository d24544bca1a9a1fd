"""Test licence detection anywhere in a file and inheritance from the nearest ancestor directory."""

import math
import re
import textwrap
from collections import Counter

import pytest

from basketspace.llm.licence_templates import HEADERS, ALL_RIGHTS_RESERVED, TEMPLATES
from basketspace.llm.licences import (
    MIN_SIMILARITY,
    _PassagePrefilter,
    _template_vectors,
    scan_licences,
)
from tests.llm.corpora import to_row_multiset, generate_texts

SCHEMA = "doc_id bigint, path string, text string, licence string, directory string"


def files(spark, rows):
    return spark.createDataFrame([(*row, "clash", "clash") for row in rows], SCHEMA)


def make_source_with_header(text: str) -> str:
    # The copyright holder is fictional.
    lines = [
        "Copyright 2020 Example Makers. All rights reserved.",
        "",
        *textwrap.wrap(text, 70),
    ]
    return "".join(f"# {line}\n" for line in lines) + "\nimport os\nprint(os.name)\n"


def test_distinguishes_similar_licences_in_line_wrapped_headers(spark):
    rows = [
        (0, f"{name}.py", make_source_with_header(text))
        for name, text in HEADERS.items()
    ]
    expected = Counter((f"{name}.py", name, "header") for name in HEADERS)
    assert (
        to_row_multiset(scan_licences(files(spark, rows)), "path", "licence", "origin")
        == expected
    )


def test_file_uses_own_licence_or_inherits_from_nearest_ancestor(spark):
    filler = "\n".join(generate_texts(1, 50_000))
    root_licence = ("MIT", "a/LICENSE")
    nested_licence = ("GPL-2.0", "a/b/Copying.txt")
    cases = [
        (1, "a/LICENSE", f"{HEADERS['MIT']}\n", *root_licence, "licence_file"),
        (
            2,
            "a/b/Copying.txt",
            "GNU GENERAL PUBLIC LICENSE\nVersion 2",
            *nested_licence,
            "licence_file",
        ),
        (3, "a/x.py", None, *root_licence, "inherited"),
        (3, "a/x.py", None, *root_licence, "inherited"),
        (None, "a/bb/x.py", "", *root_licence, "inherited"),
        (
            5,
            "./a//b/c/d/x.py",
            "She has a licence to fish.",
            *nested_licence,
            "inherited",
        ),
        (6, "a/b/c/LICENSE", "Ask us first.", *nested_licence, "inherited"),
        (
            7,
            "a/y",
            f"{filler}\nLicensed under CC BY-NC 4.0.",
            "CC-BY-NC-4.0",
            "a/y",
            "header",
        ),
        (
            8,
            "z/license.py",
            "# SPDX-License-Identifier: ISC",
            "ISC",
            "z/license.py",
            "header",
        ),
        (9, "z/x.py", filler, None, None, "none"),
        (10, None, "Released under the MIT Licence.", "MIT", None, "header"),
        (11, None, None, None, None, "none"),
        (12, "", "All rights reserved.\n" * 40_000, ALL_RIGHTS_RESERVED, "", "header"),
    ]
    actual_df = scan_licences(files(spark, [case[:3] for case in cases]))
    expected = Counter((*case[:2], *case[3:]) for case in cases)
    assert (
        to_row_multiset(
            actual_df, "doc_id", "path", "licence", "licence_path", "origin"
        )
        == expected
    )


def test_detects_notices_without_legal_keywords(spark):
    # The files are synthetic test data.
    cases = [
        ("LICENSE", HEADERS["MIT"], "MIT", "licence_file"),
        ("a", "A photo\nCC BY-NC 4.0", "CC-BY-NC-4.0", "header"),
        ("b", "Released under CC0 1.0 Universal\nA table", "CC0-1.0", "header"),
        ("c", "Creative Commons\nAttribution-ShareAlike 4.0", "CC-BY-SA-4.0", "header"),
        ("d", "Sent by the 4 of us, with a cc to the office.", "MIT", "inherited"),
        ("e", "Kommst du\nmit?", "MIT", "inherited"),
    ]
    actual_df = scan_licences(files(spark, [(0, *case[:2]) for case in cases]))
    expected = Counter((case[0], *case[2:]) for case in cases)
    assert to_row_multiset(actual_df, "path", "licence", "origin") == expected


def test_prefilter_excludes_stop_words_without_false_negatives(spark):
    vectors_df = _template_vectors(spark, TEMPLATES)
    keywords = set(
        _PassagePrefilter(vectors_df, len(TEMPLATES), MIN_SIMILARITY).key_words()
    )
    squared_similarity_bounds = Counter()
    for term, _, postings in vectors_df.collect():
        if keywords.isdisjoint(term.split()):
            squared_similarity_bounds.update(
                {template: weight**2 for template, _, weight in postings}
            )
    assert max(squared_similarity_bounds.values()) < MIN_SIMILARITY**2
    assert keywords.isdisjoint({"a", "in", "is", "of"})


def test_uses_tf_idf_cosine_similarity_and_breaks_ties_by_name(spark):
    templates = [("B", "license one"), ("A", "license one"), ("C", "license two")]
    rows = [(1, "LICENSE", "License one one"), (2, "deep/down/x", "")]
    actual = scan_licences(files(spark, rows), templates).collect()
    idf = 1 + math.log(3 / 2)
    # The terms are "license", "one", "license one" and "one one".
    doc_vector = [1, (1 + math.log(2)) * idf, idf, 1]
    template_vector = [1, idf, idf, 0]
    cosine = (
        sum(a * b for a, b in zip(doc_vector, template_vector))
        / math.hypot(*doc_vector)
        / math.hypot(*template_vector)
    )
    assert [(row.licence, row.similarity) for row in actual] == [
        ("A", pytest.approx(cosine))
    ] * 2


def test_empty_input_returns_no_rows_and_plan_has_no_python_udfs(spark, capsys):
    actual_df = scan_licences(files(spark, []))
    actual_df.explain()
    assert actual_df.collect() == [] and not re.search(
        "Python|Arrow|Pandas", capsys.readouterr().out
    )
