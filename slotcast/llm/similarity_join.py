"""Jaccard similarity self-join on word shingles, using the Chosen Path algorithm.

Identical texts collapse into one *node*. Chosen Path assigns nodes to buckets, where sketches are
compared by brute force. Each candidate pair is verified exactly, and only in the first bucket its
nodes share. Pairs never leave a task: it returns a link count per node and just enough edges to
preserve connectivity. A large group of near-duplicates would fill many buckets, so it is handled as
a dense cluster (``crowd``) whose internal pairs are evaluated once, outside the buckets.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
    to_json,
    xxhash64,
)

from slotcast.llm.batches import clustered, map_rows
from slotcast.llm.chosen_paths import JoinParams, build_leaf_buckets
from slotcast.llm.corpus import (
    BROADCAST_THRESHOLD_BYTES,
    DOC_KEY_COLUMNS,
    semi_join_docs,
    null_safe_join,
    lookup_side,
    materialize,
    text_key,
    sanitize_text,
    anti_join_docs,
)
from slotcast.llm.crowds import (
    assign_bucket_cells,
    build_core_links,
    assign_periphery_cells,
    flag_core_nodes,
    assign_clusters,
)
from slotcast.llm.shingle_sets import (
    count_sketch_matches,
    compute_intersection_sizes,
    hash_shingles,
    compute_minhash,
)
from slotcast.operators.components import find_connected_components
from slotcast.operators.joins import join_summary, salted_join

# Two independent hashes keep the collision risk negligible, even across a trillion texts.
_CONTENT = ["text_key", "second_key"]
_LINKS = "node bigint, root bigint, linked_rows bigint, linked_texts bigint"


def cluster_near_duplicates(
    docs: DataFrame, params: JoinParams = JoinParams()
) -> DataFrame:
    """Return the near-duplicate ``class_id`` and link counts for each row of ``docs``.

    Documents are linked when their similarity is at least the threshold. A class is a connected
    component of these links, identified by its smallest ``doc_id``. ``n_links`` counts the other
    rows linked to this one: ``n_copies`` are exact duplicates, and the rest have ``n_linked_texts``
    distinct texts. Every link is verified, and true links are found with at least the stated recall.

    Text is lowercased and split on whitespace. A text shorter than one shingle links only to texts
    with the same words, and null text is treated as empty. IDs may be duplicated or null; a class
    with only null IDs has a null ID. Other columns are ignored.
    """
    return _assign_classes(docs, params).select(
        "doc_id",
        col("keeper.doc_id").alias("class_id"),
        (col("count") - 1 + col("linked_rows")).alias("n_links"),
        (col("count") - 1).alias("n_copies"),
        col("linked_texts").alias("n_linked_texts"),
    )


def drop_near_duplicates(
    docs: DataFrame, params: JoinParams = JoinParams()
) -> DataFrame:
    """Keep the row with the smallest ID, unchanged, from each ``cluster_near_duplicates`` class."""
    is_canonical = struct(*DOC_KEY_COLUMNS) == struct(
        "keeper.doc_id", "keeper.text_key"
    )
    key_counts = (
        _assign_classes(docs, params)
        .groupBy(*DOC_KEY_COLUMNS, is_canonical.alias("kept"))
        .count()
    )
    duplicate_keys = materialize(key_counts.filter("NOT kept OR count > 1"))
    # The anti join also removes canonical rows with duplicate keys, so add one copy of each back.
    duplicate_canonical_keys = duplicate_keys.filter("kept")
    if duplicate_canonical_keys.isEmpty():
        return anti_join_docs(docs, duplicate_keys)
    canonical_rows = (
        semi_join_docs(docs, duplicate_canonical_keys)
        .select("doc_id", text_key(), struct("*").alias("row"))
        .groupBy(DOC_KEY_COLUMNS)
        .agg(min_by("row", to_json("row")).alias("row"))
    )
    return anti_join_docs(docs, duplicate_keys).union(canonical_rows.select("row.*"))


def _assign_classes(docs: DataFrame, params: JoinParams) -> DataFrame:
    """Return each row's key, its node's counts and its canonical document's key (``keeper``)."""
    doc_sketches = materialize(_compute_sketches(docs, params.shingle_words))
    min_doc_key = F.min(struct(isnull("doc_id").alias("nameless"), *DOC_KEY_COLUMNS))
    nodes = materialize(
        doc_sketches.groupBy(*_CONTENT, "size", "tokens", "sketch")
        .agg(min_doc_key.alias("first"), count("*").alias("count"))
        .withColumn("node", monotonically_increasing_id())
    )
    bucketed_nodes = assign_clusters(build_leaf_buckets(nodes, params), params)
    candidates = materialize(_plan_comparisons(nodes, bucketed_nodes, params))
    links = materialize(_verify_candidates(docs, nodes, candidates, params))
    cluster_members = bucketed_nodes.filter(isnotnull("crowd")).select("node", "crowd")
    if not cluster_members.isEmpty():
        links = links.unionByName(
            materialize(_verify_cluster_pairs(docs, nodes, cluster_members, params))
        )

    link_counts = links.groupBy("node").agg(
        *[F.sum(name).alias(name) for name in ("linked_rows", "linked_texts")]
    )
    node_classes = materialize(
        nodes.join(link_counts, "node", "left")
        .join(_select_canonical_docs(nodes, links), "node", "left")
        .select(
            *(*_CONTENT, "count", "linked_rows", "linked_texts"),
            coalesce("keeper", "first").alias("keeper"),
        )
        .fillna(0, ["linked_rows", "linked_texts"])
    )
    return salted_join(doc_sketches.select("doc_id", *_CONTENT), node_classes, _CONTENT)


def _compute_sketches(docs: DataFrame, shingle_words: int) -> DataFrame:
    def sketch_texts(rows: Iterator[tuple]) -> Iterator[tuple]:
        for *keys, text in rows:
            shingles = hash_shingles(text, shingle_words)
            yield *keys, len(shingles), *compute_minhash(shingles)

    texts = docs.select(
        "doc_id", text_key(), xxhash64(lit(1), sanitize_text()), sanitize_text()
    )
    key_schema = "doc_id bigint, text_key bigint, second_key bigint"
    return map_rows(
        texts, sketch_texts, f"{key_schema}, size int, tokens binary, sketch binary"
    )


def _plan_comparisons(
    nodes: DataFrame, bucketed_nodes: DataFrame, params: JoinParams
) -> DataFrame:
    """Batch the candidate pairs outside dense clusters into verification jobs of bounded size.

    Returns one row per ``job`` and node, with its index (``seat``) and its ``partners``' indices.
    """
    min_agreement = params.min_agreement

    def compare_sketches(rows: Iterator[tuple]) -> Iterator[tuple]:
        for cell, group in groupby(rows, key=itemgetter(0)):
            _, sides, node_ids, sizes, sketches, cluster_ids, prior_buckets = zip(
                *sorted(group)
            )
            if len(set(cluster_ids)) == 1:
                continue
            left, right = _find_candidate_pairs(
                np.array(sides), sketches, min_agreement
            )
            is_cross_cluster = np.take(cluster_ids, left) != np.take(cluster_ids, right)
            left = left[is_cross_cluster]
            right = right[is_cross_cluster]
            if len(left) and any(prior_buckets):
                is_first_bucket = (
                    compute_intersection_sizes(
                        [np.array(ids, np.int64) for ids in prior_buckets], left, right
                    )
                    == 0
                )
                left = left[is_first_bucket]
                right = right[is_first_bucket]
            for chunk_pair, idx, partners in _chunk_pairs(left, right, sizes, params):
                yield cell, chunk_pair, node_ids[idx], idx, partners

    node_sketches = bucketed_nodes.join(nodes.select("node", "size", "sketch"), "node")
    cell_members = assign_bucket_cells(node_sketches, params).select(
        *("cell", "side", "node", "size", "sketch"),
        coalesce("crowd", "node"),
        F.filter("buckets.bucket", lambda other: other < col("bucket")),
    )
    schema = "cell bigint, chunks bigint, node bigint, seat int, partners array<int>"
    return map_rows(clustered(cell_members, "cell"), compare_sketches, schema).select(
        xxhash64("cell", "chunks").alias("job"), "node", "seat", "partners"
    )


def _find_candidate_pairs(
    sides: np.ndarray, sketches: tuple[bytes, ...], min_agreement: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a cell's index pairs (lower first) that meet ``min_agreement``. ``sides`` must be sorted."""
    matrix = np.frombuffer(b"".join(sketches), np.uint8).reshape(len(sketches), -1)
    left_stop = sides.searchsorted(0, "right")
    right_start = sides.searchsorted(0)
    left, right = np.nonzero(
        count_sketch_matches(matrix[:left_stop], matrix[right_start:]) >= min_agreement
    )
    right += right_start
    return left[left < right], right[left < right]


def _chunk_pairs(
    left: np.ndarray, right: np.ndarray, sizes: tuple[int, ...], params: JoinParams
) -> Iterator[tuple[int, int, list[int]]]:
    """Group index pairs by chunk pair and yield each index with its higher-indexed partners."""
    chunk_by_idx = {}
    chunk = 0
    num_rows = 0
    num_shingles = 0
    for idx in sorted({*left.tolist(), *right.tolist()}):
        if (
            num_rows == params.chunk_rows
            or num_shingles + sizes[idx] > params.chunk_shingles
        ):
            chunk, num_rows, num_shingles = chunk + 1, 0, 0
        chunk_by_idx[idx], num_rows, num_shingles = (
            chunk,
            num_rows + 1,
            num_shingles + sizes[idx],
        )

    partners = defaultdict(list)
    for lower, higher in zip(left.tolist(), right.tolist()):
        chunk_pair = chunk_by_idx[lower] << 32 | chunk_by_idx[higher]
        partners[chunk_pair, lower].append(higher)
        partners.setdefault((chunk_pair, higher), [])
    return (
        (chunk_pair, idx, indices) for (chunk_pair, idx), indices in partners.items()
    )


def _verify_candidates(
    docs: DataFrame, nodes: DataFrame, candidates: DataFrame, params: JoinParams
) -> DataFrame:
    """Verify candidates and return link counts and a component ``root`` per job and linked ``node``."""

    def compare_sets(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, group in groupby(rows, key=itemgetter(0)):
            _, indices, node_ids, row_counts, partners, texts = zip(*sorted(group))
            shingle_sets = [hash_shingles(text, params.shingle_words) for text in texts]
            left = np.repeat(
                np.arange(len(shingle_sets)),
                [len(node_partners) for node_partners in partners],
            )
            right = np.searchsorted(indices, np.concatenate(partners))
            yield from _compute_links(
                node_ids, row_counts, shingle_sets, left, right, params.threshold
            )

    candidate_nodes = nodes.select("node", "first", "count").join(
        candidates.select("node").distinct(), "node"
    )
    node_texts = _join_texts(candidate_nodes, docs)
    jobs = candidates.join(node_texts, "node").select(
        "job", "seat", "node", "count", "partners", "text"
    )
    return map_rows(clustered(jobs, "job"), compare_sets, _LINKS)


def _verify_cluster_pairs(
    docs: DataFrame, nodes: DataFrame, cluster_members: DataFrame, params: JoinParams
) -> DataFrame:
    """Like ``_verify_candidates``, but for pairs within each dense cluster. Reads each text once."""
    min_agreement = params.min_agreement

    def shingle_texts(rows: Iterator[tuple]) -> Iterator[tuple]:
        for *keys, text in rows:
            yield *keys, hash_shingles(text, params.shingle_words).view(np.int64)

    def compare_sets(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, group in groupby(rows, key=itemgetter(0)):
            _, sides, node_ids, row_counts, sketches, shingles = zip(*sorted(group))
            left, right = _find_candidate_pairs(
                np.array(sides), sketches, min_agreement
            )
            if len(left):
                shingle_sets = [np.array(hashes, np.int64) for hashes in shingles]
                yield from _compute_links(
                    node_ids, row_counts, shingle_sets, left, right, params.threshold
                )

    node_sketches = cluster_members.join(
        nodes.select("node", "first", "count", "sketch"), "node"
    )
    texts = _join_texts(node_sketches, docs).select(
        "crowd", "node", "count", "sketch", "text"
    )
    schema = "crowd bigint, node bigint, copies bigint, sketch binary, shingles array<bigint>"
    node_shingles = materialize(
        flag_core_nodes(materialize(map_rows(texts, shingle_texts, schema)), params)
    )
    cells = assign_periphery_cells(node_shingles, params).select(
        "cell", "side", "node", "copies", "sketch", "shingles"
    )
    return build_core_links(node_shingles).unionByName(
        map_rows(clustered(cells, "cell"), compare_sets, _LINKS)
    )


def _join_texts(nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """Replace each node's ``first`` document key with that document's ``text``."""
    keyed_nodes = nodes.select("first.doc_id", "first.text_key", "*").drop("first")
    texts = docs.select("doc_id", text_key(), sanitize_text().alias("text"))
    return (
        null_safe_join(texts, lookup_side(keyed_nodes), DOC_KEY_COLUMNS)
        .drop(*DOC_KEY_COLUMNS)
        .dropDuplicates(["node"])
    )


def _compute_links(
    names: Sequence[int],
    row_counts: Sequence[int],
    shingle_sets: Sequence[np.ndarray],
    left: np.ndarray,
    right: np.ndarray,
    threshold: float,
) -> Iterator[tuple]:
    """Compute exact Jaccard similarity for each pair and yield a ``_LINKS`` row per linked node."""
    sizes = np.array([len(hashes) for hashes in shingle_sets])
    overlaps = compute_intersection_sizes(shingle_sets, left, right)
    is_similar = overlaps / (sizes[left] + sizes[right] - overlaps) >= threshold
    src = np.concatenate([left[is_similar], right[is_similar]])
    dst = np.concatenate([right[is_similar], left[is_similar]])
    roots = _find_component_roots(np.array(names), src, dst)
    linked_texts = np.bincount(src)
    linked_rows = np.bincount(src, np.array(row_counts)[dst])
    for idx in np.flatnonzero(linked_texts):
        yield names[idx], roots[idx], int(linked_rows[idx]), linked_texts[idx]


def _find_component_roots(
    names: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """For each node in a job, return the smallest node ID in its connected component."""
    roots = names.copy()
    while (roots[dst] < roots[src]).any():
        np.minimum.at(roots, src, roots[dst])
    return roots


def _select_canonical_docs(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Map each linked ``node`` to the smallest document key in its class (``keeper``)."""
    non_roots = find_connected_components(
        links.select("node", "root"), BROADCAST_THRESHOLD_BYTES
    )
    roots = non_roots.select(col("smallest").alias("node"), "smallest").distinct()
    members = materialize(
        non_roots.union(roots).join(nodes.select("node", "first"), "node")
    )
    classes = members.groupBy("smallest").agg(
        F.min("first").alias("keeper"), count("*").alias("count")
    )
    return join_summary(
        members, classes, ["smallest"], BROADCAST_THRESHOLD_BYTES
    ).select("node", "keeper")
