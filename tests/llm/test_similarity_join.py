"""Test the chosen-path similarity join against a brute-force all-pairs comparison."""

from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lpad, repeat

from slotcast.llm import similarity_join
from slotcast.llm.batches import map_rows
from slotcast.llm.chosen_paths import JoinParams, build_leaf_buckets
from slotcast.llm.similarity_join import drop_near_duplicates, cluster_near_duplicates
from tests.compare import rows
from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    sort_rows,
    generate_text,
    words,
)

SMALL_CHUNK_PARAMS = JoinParams(
    recall=0.9999, bucket_rows=12, max_depth=2, chunk_rows=5, chunk_shingles=700
)


def shingles(text):
    tokens = (text or "").lower().encode().split()
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}


def reference_similarity_join(input_rows):
    """Yield each row's ID, the minimum ID in its cluster and its number of direct matches."""
    shingle_sets = [shingles(text) for _, text in input_rows]

    def is_similar(left, right):
        overlap = len(left & right)
        return 5 * overlap >= 4 * (len(left) + len(right) - overlap)

    adjacency = [
        {i for i, right in enumerate(shingle_sets) if is_similar(left, right)}
        for left in shingle_sets
    ]
    for (doc_id, _), neighbors in zip(input_rows, adjacency):
        component = neighbors
        while (
            expanded := set().union(*(adjacency[i] for i in component))
        ) != component:
            component = expanded
        class_id = min({input_rows[i][0] for i in component} - {None}, default=None)
        yield doc_id, class_id, len(neighbors) - 1


@pytest.fixture(scope="module")
def corpus():
    rng, texts = Random(1), []
    base_words = words(rng, 150)
    chain_words = words(rng, 300)
    passage = generate_text(rng, 50)
    for _ in range(50):
        edit_indices = rng.sample(range(150), rng.randint(0, 4))
        texts.append(
            " ".join(
                "x" if i in edit_indices else word for i, word in enumerate(base_words)
            )
        )
    texts += [" ".join(chain_words[start : start + 94]) for start in range(0, 200, 10)]
    texts += [f"{passage} {generate_text(rng, 30)}" for _ in range(40)]
    texts += ["Few words", "few  WORDS", "few words more"] + [
        generate_text(rng, 40)
    ] * 50
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        *make_edge_case_rows(),
        (None, texts[0]),
        (7000, make_edge_case_rows()[4][1][900:]),
    ]


@pytest.mark.parametrize(
    "params", [JoinParams(), SMALL_CHUNK_PARAMS], ids=["default", "small units"]
)
def test_clusters_and_link_counts_match_brute_force(spark, corpus, params):
    clusters_df = cluster_near_duplicates(documents(spark, corpus), params)
    assert sort_rows(rows(clusters_df, "doc_id", "class_id", "n_links")) == sort_rows(
        reference_similarity_join(corpus)
    )


def test_deduplication_keeps_one_unchanged_row_per_cluster(spark):
    text = generate_text(Random(2), 100)
    input_rows = [(3, text + " More."), (2, text), (None, text), *make_edge_case_rows()]
    docs_df = documents(spark, input_rows)
    deduped_df = drop_near_duplicates(docs_df)
    blank_duplicates = [(9001, ""), make_edge_case_rows()[2], (None, None)]
    assert deduped_df.dtypes == docs_df.dtypes
    assert sort_rows(rows(deduped_df, "doc_id", "text")) == sort_rows(
        {(2, text), *make_edge_case_rows()} - {*blank_duplicates}
    )


def test_deeper_paths_need_more_runs_for_the_same_recall():
    params = JoinParams()
    assert params.run_miss(depth=1, runs=1) == pytest.approx(0.16, abs=0.001)
    assert (
        params.run_miss(1, 8) < params.run_miss(12, 24) < 0.01 < params.run_miss(12, 8)
    )


def test_broadcasts_only_large_buckets_and_preserves_membership(spark, monkeypatch):
    broadcast_sizes = []
    original_broadcast = broadcast
    monkeypatch.setattr(
        F,
        "broadcast",
        lambda df: broadcast_sizes.append(df.count()) or original_broadcast(df),
    )
    group = expr("if(id < 100, 0, id DIV 2)").cast("string")
    tokens = repeat(lpad(group, 4, "0"), 64).cast("binary")
    sets_df = spark.range(501).select(col("id").alias("node"), tokens.alias("tokens"))
    leaves_df = build_leaf_buckets(sets_df, JoinParams(bucket_rows=12))
    expected = {(node, 100 if node < 100 else 2) for node in range(500)}
    assert set(rows(leaves_df, "node", "count")) == expected
    assert max(broadcast_sizes) == len(rows(leaves_df.filter("node = 0")))


def test_deeper_splits_do_not_rescan_input(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def generate_overlapping_tokens(nodes):
        for (node,) in nodes:
            rows_read.add(1)
            yield node, b"".join(Random(node).choices([b"aaaa", b"bbbb"], k=64))

    sets_df = map_rows(
        spark.range(200, numPartitions=1),
        generate_overlapping_tokens,
        "node bigint, tokens binary",
    )
    shallow_df = build_leaf_buckets(
        sets_df, JoinParams(recall=0.5, bucket_rows=12, max_depth=1)
    )
    shallow_rows_read = rows_read.value
    deep_df = build_leaf_buckets(
        sets_df, JoinParams(recall=0.5, bucket_rows=12, max_depth=3)
    )
    assert rows_read.value == 2 * shallow_rows_read
    assert min(rows(deep_df, "count")) < min(rows(shallow_df, "count"))


def mutate_words(base_words, indices, suffix):
    return " ".join(
        f"{word}{suffix}" if i in indices else word for i, word in enumerate(base_words)
    )


@pytest.fixture
def compared(monkeypatch):
    """Record the number of rows that each step sends to its comparison tasks."""
    row_counts = []
    original_clustered = similarity_join.clustered

    def clustered_spy(members_df, key):
        row_counts.append(members_df.count())
        return original_clustered(members_df, key)

    monkeypatch.setattr(similarity_join, "clustered", clustered_spy)
    return row_counts


def test_links_nearly_identical_documents_without_comparing_shingle_sets(
    spark, compared
):
    base_words = words(Random(3), 200)
    input_rows = [
        (doc_id, mutate_words(base_words, {doc_id % 200}, doc_id))
        for doc_id in range(300)
    ]
    clusters_df = cluster_near_duplicates(
        documents(spark, input_rows), JoinParams(bucket_rows=50, chunk_rows=25)
    )
    assert sorted(rows(clusters_df, "doc_id", "class_id", "n_links")) == [
        (n, 0, 299) for n in range(300)
    ]
    sketch_row_count, *set_row_counts = compared
    assert sketch_row_count < len(input_rows)
    assert not any(set_row_counts)


def test_finds_all_links_in_overlapping_loose_groups(spark):
    rng = Random(4)
    base_words = words(rng, 190)
    starts = [0] * 90 + [40] * 90 + list(range(40))
    texts = [
        mutate_words(
            base_words[start : start + 150],
            rng.sample(range(150), rng.randint(0, 4)),
            suffix,
        )
        for suffix, start in enumerate(starts)
    ]
    input_rows = [*enumerate(texts), (None, texts[1]), (5, texts[100])]
    params = JoinParams(recall=0.9999, bucket_rows=70, max_depth=1, chunk_shingles=3000)
    clusters_df = cluster_near_duplicates(documents(spark, input_rows), params)
    assert sort_rows(rows(clusters_df, "doc_id", "class_id", "n_links")) == sort_rows(
        reference_similarity_join(input_rows)
    )
