"""Shared corpus utilities for text handling, document keys, joins and intermediate tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    struct,
    transform,
    xxhash64,
)

from slotcast.operators.joins import broadcast_if_small
from slotcast.scratch import stage_to_parquet
from slotcast.session import configured

# Executors processing batches of long texts have little memory left for broadcast tables.
BROADCAST_THRESHOLD_BYTES = 16 * 1024 * 1024

# In Spark regexes, whitespace means space and the ASCII characters from tab to carriage return.
WORD_PATTERN = r"\S+"
DOC_KEY_COLUMNS = ["doc_id", "text_key"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def text_key() -> Column:
    """Hash the text to distinguish rows with a duplicate or null ``doc_id``."""
    return xxhash64(sanitize_text()).alias("text_key")


def matches(text: Column, pattern: str) -> Column:
    """Extract all matches of a regular expression, in order."""
    return regexp_extract_all(text, lit(pattern), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` uses it."""
    return transform(array(value), lambda x: body(x))[0]


def lookup_side(df: DataFrame) -> DataFrame:
    """Broadcast a join input if its measured size is small; otherwise fall back to a shuffle."""
    return broadcast_if_small(df, BROADCAST_THRESHOLD_BYTES)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join using null-safe equality on the join keys."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def anti_join_docs(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose (``doc_id``, ``text_key``) is not in ``doc_keys``."""
    return _filter_by_doc_key(docs, doc_keys, "left_anti")


def semi_join_docs(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose (``doc_id``, ``text_key``) is in ``doc_keys``."""
    return _filter_by_doc_key(docs, doc_keys, "left_semi")


def _filter_by_doc_key(docs: DataFrame, doc_keys: DataFrame, how: str) -> DataFrame:
    lookup_df = lookup_side(doc_keys.select(struct(*DOC_KEY_COLUMNS).alias("identity")))
    return docs.join(
        lookup_df, struct("doc_id", text_key()) == lookup_df["identity"], how
    )


def materialize(df: DataFrame) -> DataFrame:
    """Stage ``df`` as Parquet in the shared directory and clean up its shuffle files."""
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with configured(df.sparkSession, cleanup_conf):
        return stage_to_parquet(df)
