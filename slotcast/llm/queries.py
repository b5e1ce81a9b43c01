"""Queries that run each corpus operator on a full table, reducing large outputs to digests.

``data_dir`` must contain ``documents`` and, for some queries, ``labels``, ``benchmark`` or ``pages``.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    sha2,
    size,
    transform,
)

from slotcast.llm.byte_bpe import Vocabulary
from slotcast.llm.contamination import find_contamination
from slotcast.llm.corpus import read_table
from slotcast.llm.licenses import scan_licenses
from slotcast.llm.page_differencing import extract_main_text
from slotcast.llm.quality import evaluate_quality
from slotcast.llm.repeated_passages import remove_repeated_passages
from slotcast.llm.secret_scan import BASE_RULES, RULES, find_secrets
from slotcast.llm.sharding import plan_shards
from slotcast.llm.similarity_join import cluster_near_duplicates
from slotcast.llm.tokenization import encode
from slotcast.llm.toxicity import THRESHOLD, is_held_out, score_toxicity, train_toxicity

NUM_SHARDS = 16


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, language profile distances and ``kept`` flag."""
    return evaluate_quality(read_table(spark, data_dir, "documents"))


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 16 shards with near-equal byte size and similar metadata."""
    return plan_shards(
        read_table(spark, data_dir, "documents"), shards=NUM_SHARDS
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return encode(docs, Vocabulary.load(), round_trip=True).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's full-text license match and the licenses declared in its lines."""
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "digest",
        "text_license",
        size("licenses").cast("bigint").alias("n_licenses"),
        array_join("licenses", ",").alias("licenses"),
    )


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the repeats of 100+ bytes removed per document, with a digest of what remains."""
    removed_bytes = aggregate(
        "removed",
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["stop"] - span["start"],
    )
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the 20% of labels held out."""
    docs = read_table(spark, data_dir, "documents")
    model = train_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= THRESHOLD).cast("int").alias("predicted"),
        "n_clauses",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest for the three base rules.

    Base rule spans cover the whole match, so an assignment's span starts at the variable name.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    rules = [replace(rule, whole_match=rule in BASE_RULES) for rule in RULES]
    return find_secrets(read_table(spark, data_dir, "documents"), rules).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document and list the matching items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "contaminated",
        size("item_ids").cast("bigint").alias("n_items"),
        array_join(col("item_ids").cast("array<string>"), ",").alias("items"),
        coalesce("containment", lit(0.0)).alias("containment"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, data_dir, "pages")).select(
        *("page_id", "url", "text"),
        length("text").cast("bigint").alias("n_chars"),
        *("n_lines", "n_shared"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))
