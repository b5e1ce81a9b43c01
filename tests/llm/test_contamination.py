"""Test contamination detection against a brute-force comparison of all item-document pairs."""

import re
from random import Random

import pyarrow as pa

from slotcast.llm.contamination import decontaminate, find_contamination
from tests.compare import rows
from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    sort_rows,
    generate_text,
    table,
    with_clashing_columns,
)


def words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def shingles(text, width):
    tokens = words(text)
    return {tuple(tokens[i : i + width]) for i in range(len(tokens) - width + 1)}


def reference_contamination_search(input_rows, items):
    item_shingle_sets = [
        (item_id, shingles(text, min(len(words(text)), 5)))
        for item_id, text in items
        if words(text)
    ]
    for doc_id, text in input_rows:
        doc_shingles = {
            shingle for width in range(1, 6) for shingle in shingles(text, width)
        }
        scores = [
            (item_id, len(item & doc_shingles) / len(item))
            for item_id, item in item_shingle_sets
        ]
        matches = {
            item_id: containment
            for item_id, containment in scores
            if containment >= 0.8
        }
        yield doc_id, bool(matches), sorted(matches.keys() - {None}), max(
            matches.values(), default=None
        )


def benchmark(spark, items):
    return with_clashing_columns(
        table(spark, items, item_id=pa.int64(), text=pa.string())
    )


def test_detects_items_of_any_length_at_or_above_threshold(spark):
    rng = Random(1)
    template = "Which of the following statements is correct here"
    texts = [generate_text(rng, size) for size in (5, 9, 14, 20, 21, 36, 37, 64, 300)]
    texts += [f"{template}: {generate_text(rng, 12)}" for _ in range(8)]
    items = [
        *enumerate(texts),
        (50, texts[2]),
        (50, texts[2]),
        (51, None),
        (52, "the of"),
    ]
    items.append((None, generate_text(rng, 20)))

    input_rows = [
        *make_edge_case_rows(),
        (None, texts[3]),
        (8000, template),
        (8001, items[-1][1]),
    ]
    input_rows += [
        (8002, f"{generate_text(rng, 20_000)} {texts[2].upper()}, {texts[0]}")
    ] * 2
    for doc_id in range(200):
        item_words = rng.choice(texts).split()
        prefix = " ".join(item_words[: round(len(item_words) * rng.uniform(0.75, 1))])
        input_rows.append(
            (doc_id, f"{generate_text(rng, rng.randint(0, 200))} {prefix}")
        )

    docs_df = documents(spark, input_rows)
    expected = list(reference_contamination_search(input_rows, items))
    assert sort_rows(
        rows(find_contamination(docs_df, benchmark(spark, items)))
    ) == sort_rows(expected)
    assert any(containment == 0.8 for *_, containment in expected)

    clean_df = decontaminate(docs_df, benchmark(spark, items))
    assert clean_df.columns == docs_df.columns
    assert sort_rows(rows(clean_df, "doc_id", "text")) == sort_rows(
        row
        for row, (_, contaminated, *_) in zip(input_rows, expected)
        if not contaminated
    )


def test_items_shorter_than_a_shingle_require_full_match(spark):
    # The questions and the documents that quote them are synthetic test data.
    texts = [
        "Osmosis",
        "Define entropy.",
        "Who wrote Hamlet?",
        "Who wrote Hamlet first?",
    ]
    texts += [
        "世界上最高的山是哪座？",
        "DNAとは何ですか",
        "Name the five great lakes",
        "?!",
        None,
    ]
    items = [*enumerate(texts), (20, "define ENTROPY"), (None, "Spell rhythm")]
    cases = [
        (0, "osmosis", True, [0]),
        (1, "Now DEFINE,\nentropy! Define entropy", True, [1, 20]),
        (1, "Redefine entropy, define entropyx or entropy define?!", False, []),
        *[(2, "Say who wrote Hamlet", True, [2])] * 2,
        (None, "Who wrote Hamlet first? Nobody knows.", True, [2, 3]),
        (3, "Who first wrote Hamlet?", False, []),
        (4, "问题：世界上最高的山是哪座？", True, [4]),
        (5, "请问世界上最高的山是哪座呢", True, [4]),
        (6, "世界上最高的楼是哪座？", False, []),
        (7, "ではDNAとは何ですかと聞いた", True, [5]),
        (8, "Name the five great lakes, then osmosis.", True, [0, 6]),
        (9, "Please spell rhythm.", True, []),
        (10, None, False, []),
    ]
    docs_df = documents(spark, [case[:2] for case in cases])
    assert sort_rows(
        rows(find_contamination(docs_df, benchmark(spark, items)))
    ) == sort_rows(
        (doc_id, contaminated, ids, 1.0 if contaminated else None)
        for doc_id, _, contaminated, ids in cases
    )
    clean_rows = rows(decontaminate(docs_df, benchmark(spark, items)), "doc_id", "text")
    assert sort_rows(clean_rows) == sort_rows(case[:2] for case in cases if not case[2])


def test_empty_benchmark_keeps_all_documents(spark):
    clean_df = decontaminate(
        documents(spark, make_edge_case_rows()), benchmark(spark, [])
    )
    assert clean_df.count() == len(make_edge_case_rows())
