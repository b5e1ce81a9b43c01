"""Test the corpus queries and pipeline on sample and empty tables."""

import hashlib
import html
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from slotcast.llm import queries
from tests.compare import records, rows
from tests.llm.test_contamination import reference_contamination_search
from tests.llm.test_repeated_passages import reference_remove_repeats
from tests.llm.test_secret_scan import plain_spans
from tests.llm.test_similarity_join import reference_similarity_join

TABLES = ("documents", "labels", "benchmark", "pages")


def sample(data_dir, table_name, *columns):
    return rows(pq.read_table(Path(data_dir, f"{table_name}.parquet")), *columns)


def digest(data):
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def no_rows_dir(sample_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("no_rows")
    for name in TABLES:
        schema = pq.read_schema(Path(sample_dir, f"{name}.parquet"))
        pq.write_table(schema.empty_table(), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    "query",
    [
        queries.quality_verdicts,
        queries.shard_manifest,
        queries.token_round_trip,
        queries.license_findings,
        queries.repeat_removal,
        queries.toxicity_scores,
        queries.secret_findings,
        queries.benchmark_leaks,
        queries.page_texts,
        queries.near_duplicate_classes,
        corpus_pipeline.run,
    ],
    ids=lambda query: query.__name__,
)
def test_empty_input_returns_no_rows(spark, no_rows_dir, query):
    assert records(query(spark, no_rows_dir)) == []


def test_repeat_removal_matches_brute_force(spark, sample_dir):
    docs = sample(sample_dir, "documents", "doc_id", "text")
    expected = []
    for doc_id, spans, kept_bytes in reference_remove_repeats(docs, 100):
        num_removed = sum(stop - start for start, stop in spans)
        expected.append(
            (
                doc_id,
                num_removed + len(kept_bytes),
                num_removed,
                len(spans),
                digest(kept_bytes),
            )
        )
    assert rows(queries.repeat_removal(spark, sample_dir)) == sorted(expected)


def test_secrets_are_listed_and_counted(spark, larger_sample_dir):
    expected = []
    for doc_id, text in sample(larger_sample_dir, "documents", "doc_id", "text"):
        spans = plain_spans(text, whole_kinds=["assign"])
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            (doc_id, *counts, digest(serialized_spans.encode()), serialized_spans)
        )
    assert rows(queries.secret_findings(spark, larger_sample_dir)) == expected


def test_assignment_span_includes_key_and_min_length_applies_to_value(spark, tmp_path):
    # These are fake test credentials.
    texts = [f'é Token = "{"ab12" * 8}" AKIA{"EXAMPLE0" * 2}', "password=1234567", None]
    pq.write_table(
        pa.table({"doc_id": [1, 2, 3], "text": texts}), tmp_path / "documents.parquet"
    )
    serialized_spans = "assign:2:43,hex:11:43,access:45:65"
    assert rows(queries.secret_findings(spark, str(tmp_path))) == [
        (1, 1, 1, 1, digest(serialized_spans.encode()), serialized_spans),
        (2, 0, 0, 0, digest(b""), ""),
        (3, 0, 0, 0, digest(b""), ""),
    ]


def test_toxicity_f1_meets_threshold_on_held_out_set(spark, larger_sample_dir):
    labels = dict(sample(larger_sample_dir, "labels", "doc_id", "toxic"))
    held_out_df = queries.toxicity_scores(spark, larger_sample_dir).filter("held_out")
    outcomes = [
        (labels.get(doc_id), pred)
        for doc_id, pred in rows(held_out_df, "doc_id", "predicted")
    ]
    true_positives = outcomes.count((1, 1))
    errors = outcomes.count((1, 0)) + outcomes.count((0, 1))
    assert 2 * true_positives / (2 * true_positives + errors) >= 0.85


def test_extracted_text_matches_article_content(spark, larger_sample_dir):
    expected = []
    for page_id, page_html in sample(larger_sample_dir, "pages", "page_id", "html"):
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page_html)[1]
        )
        lines = [" ".join(html.unescape(block).split()) for block in blocks]
        expected.append((page_id, "\n".join(filter(None, lines))))
    assert (
        rows(queries.page_texts(spark, larger_sample_dir), "page_id", "text")
        == expected
    )


@pytest.fixture
def leaky_dir(sample_dir, tmp_path):
    """Directory containing the sample dataset plus one document with a fake password."""
    for name in TABLES:
        table = pq.read_table(Path(sample_dir, f"{name}.parquet"))
        if name == "documents":
            secret_row = {
                "doc_id": 10**6,
                "text": "Log in with password=notarealone please.",
            }
            table = pa.concat_tables(
                [table, pa.Table.from_pylist([secret_row], table.schema)]
            )
        pq.write_table(table, tmp_path / f"{name}.parquet")
    return str(tmp_path)


def test_pipeline_applies_every_stage(spark, leaky_dir):
    non_toxic_df = queries.toxicity_scores(spark, leaky_dir).filter("predicted = 0")
    texts = dict(sample(leaky_dir, "documents", "doc_id", "text"))
    non_toxic = [(doc_id, texts[doc_id]) for (doc_id,) in rows(non_toxic_df, "doc_id")]
    deduped = [
        (doc_id, texts[doc_id])
        for doc_id, class_id, _ in reference_similarity_join(non_toxic)
        if doc_id == class_id
    ]
    contamination_results = reference_contamination_search(
        deduped, sample(leaky_dir, "benchmark")
    )
    clean_ids = [
        doc_id for doc_id, contaminated, *_ in contamination_results if not contaminated
    ]
    assert len(texts) > len(non_toxic) > len(deduped) > len(clean_ids)

    result = dict(rows(corpus_pipeline.run(spark, leaky_dir), "doc_id", "text"))
    assert list(result) == clean_ids
    assert not any(map(plain_spans, result.values()))
    changed_ids = [doc_id for doc_id in clean_ids if result[doc_id] != texts[doc_id]]
    assert changed_ids and changed_ids == [
        doc_id for doc_id in clean_ids if plain_spans(texts[doc_id])
    ]
