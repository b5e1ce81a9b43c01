"""Test quality rules against a pure-Python reference and known types of low-quality text."""

import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import lit

from slotcast.llm import quality
from tests.compare import assert_results_equal, get_physical_plan, rows
from tests.llm.samples import (
    COMMON_WORDS,
    documents,
    make_edge_case_rows,
    sort_rows,
    generate_text,
    words,
)

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_quality_metrics(text):
    tokens = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    repeat_indices = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(8)
    }
    num_symbols = sum(char in "#*$%&|<>" for char in text)
    failed = len(tokens) < 20 or 100 * len(repeat_indices) > 30 * len(tokens)
    num_dup_lines = len(lines) - len(set(lines))
    return (
        len(tokens),
        len("".join(tokens)),
        num_symbols,
        num_dup_lines,
        len(repeat_indices),
        failed,
    )


def test_metrics_match_reference_implementation(spark):
    rng = Random(1)
    fragments = ["a ", "b ", "a\n", "<é>\t", "\n"]
    weights = [9, 3, 1, 1, 1]
    random_rows = [
        (size, "".join(rng.choices(fragments, weights, k=size))) for size in range(80)
    ]
    whitespace_row = (102, "a\x0bb\x0cc\rd\x1ce\x1ff\x85g\xa0h\u2003i\u2028j\u3000k")
    input_rows = [
        *random_rows,
        (100, "x " * 8),
        (101, "x " * 9),
        whitespace_row,
        *make_edge_case_rows(),
    ]
    quality_df = quality.evaluate_quality(documents(spark, input_rows))
    assert sort_rows(rows(quality_df, "doc_id", *METRIC_COLUMNS)) == sort_rows(
        (doc_id, *reference_quality_metrics(text or "")) for doc_id, text in input_rows
    )
    assert quality_df.where("kept IS NULL OR (kept AND base_failed)").isEmpty()
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(quality_df))


def test_language_profile_distance_rejects_junk_and_keeps_prose(spark):
    rng = Random(2)
    clean_rows = [
        (doc_id, generate_text(rng, rng.randint(20, 400)), "xx") for doc_id in range(60)
    ]
    keywords = " ".join(word for word in words(rng, 900) if word not in COMMON_WORDS)
    input_rows = [
        *clean_rows,
        (100, generate_text(rng, 200).upper(), "xx"),
        (101, " ".join(f"{word}###" for word in words(rng, 100)), "xx"),
        (102, keywords, "xx"),
        (103, generate_text(rng, 200).upper(), None),
        (104, generate_text(rng, 200), None),
        (105, generate_text(rng, 200), "rare"),
        (106, " ".join("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), "xx"),
    ]
    results = {
        row.doc_id: row
        for row in quality.evaluate_quality(documents(spark, input_rows)).collect()
    }
    assert {doc_id for doc_id, row in results.items() if not row.kept} == {
        100,
        101,
        102,
        103,
    }
    assert not any(row.base_failed for row in results.values())
    assert results[105].word_distance is None and results[105].char_distance < 0.1
    assert results[106].char_distance is None


def test_builds_language_profiles_from_input_unless_provided(spark):
    rng = Random(3)
    clean_rows = [(doc_id, generate_text(rng, 200), "xx") for doc_id in range(20)]
    blank_rows = [(100 + i, "", "yy") for i in range(20)]
    docs_df = documents(spark, [*clean_rows, *blank_rows, *make_edge_case_rows()])
    profiles_df = quality.build_language_profiles(docs_df)
    assert rows(profiles_df, "lang") == [("*",), ("xx",)]
    quality_df = quality.evaluate_quality(docs_df, profiles_df)
    assert_results_equal(quality.evaluate_quality(docs_df), quality_df)
    assert not re.search(
        "Python|Pandas|Arrow",
        get_physical_plan(profiles_df) + get_physical_plan(quality_df),
    )

    uppercase_df = documents(
        spark, [(doc_id, text.upper(), lang) for doc_id, text, lang in clean_rows]
    )
    assert set(rows(quality.evaluate_quality(uppercase_df), "kept")) == {(True,)}
    assert set(rows(quality.evaluate_quality(uppercase_df, profiles_df), "kept")) == {
        (False,)
    }


@pytest.mark.parametrize(
    ("first", "second", "distance"),
    [
        ([1, 3], [2, 6], 0),
        ([1, 0], [0, 5], 1),
        ([1, 1], [1, 0], 0.557923),
        ([0, 0], [1, 1], None),
    ],
)
def test_jensen_shannon_distance_matches_known_values(spark, first, second, distance):
    result_df = spark.range(1).select(
        quality.jensen_shannon_distance(lit(first), lit(second))
    )
    assert result_df.first()[0] == pytest.approx(distance, abs=1e-6)
