"""Benchmark decontamination using a size-partitioned MinHash containment search.

Containment is the fraction of a benchmark item's word shingles that appear in a document.
Fixed-length signatures cannot estimate it, because a long document's signature would rarely sample
a short item. Signature length therefore scales with size:

- Items are partitioned by shingle count in powers of two. An item's signature is its bottom-k
  shingle hashes, where k depends on the upper bound of its partition.
- A document's signature contains all its hashes up to the maximum in any item signature, so it
  grows with the document. It is matched only against partitions whose items the document is long
  enough to contain.

Since k exceeds the number of shingles a match may be missing, there are no false negatives.
Candidates are then verified against the actual shingles. An item shorter than a shingle is matched
exactly, as a single shingle of its own length. All steps use native Spark expressions.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    ceil,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    explode,
    explode_outer,
    least,
    lit,
    log2,
    lower,
    md5,
    row_number,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from slotcast.llm.corpus import (
    BROADCAST_THRESHOLD_BYTES,
    DOC_KEY_COLUMNS,
    semi_join_docs,
    null_safe_join,
    let,
    lookup_side,
    matches,
    text_key,
    sanitize_text,
    anti_join_docs,
)
from slotcast.operators.joins import join_summary
from slotcast.scratch import checkpoint_rows

_LETTERS = r"\p{L}\p{M}\p{N}"
_UNSPACED_SCRIPTS = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}ー\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
_WORD_PATTERN = f"[{_LETTERS}]+"
# Matches a word, or a single character in unspaced scripts, where quotes can start or end anywhere.
_TOKEN_PATTERN = rf"[{_LETTERS}&&[^{_UNSPACED_SCRIPTS}]]+|[{_LETTERS}]\p{{M}}*"


@dataclass(frozen=True)
class ContainmentParams:
    """Settings that determine whether a document contains a benchmark item."""

    shingle_words: int = 5
    threshold: float = 0.8
    # Minimum signature hashes a candidate must match, or all of them if the signature is shorter.
    min_hits: int = 3

    def needed(self, num_shingles: Column) -> Column:
        """Return the minimum number of shared shingles required to meet the threshold."""
        return ceil(num_shingles * lit(self.threshold).cast("decimal(10, 9)")).cast(
            "int"
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    params: ContainmentParams = ContainmentParams(),
) -> DataFrame:
    """Return a ``contaminated`` flag and the matching ``item_ids`` for each row of ``docs``.

    ``containment`` is the maximum over the matching items, or null if there are none. Words are
    lowercased runs of letters and digits. Null texts and texts without words never match. An item
    shorter than a shingle must appear in full, possibly inside a longer run in unspaced scripts.
    IDs may be duplicated or null; an item with a null ID still flags the document but is omitted
    from ``item_ids``. Other columns are ignored.
    """
    contaminated = (
        _find_contained_items(docs, benchmark, params)
        .groupBy(DOC_KEY_COLUMNS)
        .agg(
            sort_array(collect_set("item_id")).alias("item_ids"),
            F.max("containment").alias("containment"),
        )
    )
    return null_safe_join(
        docs.select("doc_id", text_key()),
        lookup_side(contaminated),
        DOC_KEY_COLUMNS,
        "left",
    ).select(
        "doc_id",
        col("containment").isNotNull().alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        "containment",
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    params: ContainmentParams = ContainmentParams(),
) -> DataFrame:
    """Drop the rows of ``docs`` that ``find_contamination`` flags, leaving the rest unchanged."""
    return anti_join_docs(docs, _find_contained_items(docs, benchmark, params))


def _find_contained_items(
    docs: DataFrame, benchmark: DataFrame, params: ContainmentParams
) -> DataFrame:
    """Return the (document, ``item_id``) pairs whose exact ``containment`` meets the threshold."""
    if not 0 < params.threshold <= 1 or min(params.shingle_words, params.min_hits) < 1:
        raise ValueError(
            "The threshold must be in (0, 1], and the other parameters positive."
        )
    # Key items by their normalized text so that duplicates are searched only once.
    items = benchmark.select(
        "item_id", "text", md5(array_join(_tokenize(), " ")).alias("item")
    )
    width = params.shingle_words
    item_shingles = checkpoint_rows(
        _explode_shingles(items, [col("item")], width)
        .select("item", "hash", "shingle")
        .distinct()
    )
    sizes = item_shingles.groupBy("item").agg(count("*").alias("size"))
    candidates = checkpoint_rows(
        _find_candidates(docs, _build_signatures(item_shingles, sizes, params), params)
    )

    doc_keys = [col("doc_id"), text_key()]
    candidate_shingles = lookup_side(
        candidates.join(lookup_side(item_shingles.drop("hash")), "item")
    )
    doc_shingles = _explode_shingles(
        semi_join_docs(docs, candidates), doc_keys, width
    ).select(*DOC_KEY_COLUMNS, "shingle")
    verified = (
        null_safe_join(doc_shingles, candidate_shingles, [*DOC_KEY_COLUMNS, "shingle"])
        .groupBy(*DOC_KEY_COLUMNS, "item", "size")
        .agg(count_distinct("shingle").alias("shared"))
        .filter(col("shared") >= params.needed(col("size")))
        .join(lookup_side(items.select("item", "item_id").distinct()), "item")
        .select(
            *DOC_KEY_COLUMNS,
            "item_id",
            (col("shared") / col("size")).alias("containment"),
        )
    )
    short_items = items.filter(size(_tokenize()).between(1, width - 1))
    return (
        verified
        if short_items.isEmpty()
        else verified.unionByName(_find_exact_matches(docs, short_items, width))
    )


def _find_exact_matches(docs: DataFrame, items: DataFrame, width: int) -> DataFrame:
    """Return (document, ``item_id``) pairs for exact phrase matches, with a ``containment`` of 1.

    An item's first ``width`` tokens locate candidate positions, where the full phrase is verified.
    """
    tokens = _tokenize(_TOKEN_PATTERN)
    phrases = checkpoint_rows(
        items.select(
            "item_id",
            array_join(tokens, " ").alias("phrase"),
            array_join(F.slice(tokens, 1, width), " ").alias("shingle"),
            size(tokens).alias("length"),
        )
    )
    prefix_widths = phrases.agg(collect_set(least("length", lit(width)))).first()[0]
    doc_keys = [col("doc_id"), text_key()]
    spans = (
        reduce(
            DataFrame.union,
            [
                _explode_shingles(docs, doc_keys, n, _TOKEN_PATTERN)
                for n in prefix_widths
            ],
        )
        .join(lookup_side(phrases.select("shingle", "length").distinct()), "shingle")
        .groupBy(DOC_KEY_COLUMNS)
        .agg(collect_set(struct("place", "length")).alias("spans"))
    )

    def extract_phrases(doc_tokens: Column) -> Column:
        return transform(
            "spans",
            lambda span: array_join(
                F.slice(doc_tokens, span["place"] + 1, span["length"]), " "
            ),
        )

    return (
        null_safe_join(
            docs.select(*doc_keys, "text"), lookup_side(spans), DOC_KEY_COLUMNS
        )
        .select(
            *DOC_KEY_COLUMNS,
            explode(array_distinct(let(tokens, extract_phrases))).alias("phrase"),
        )
        .join(lookup_side(phrases.select("phrase", "item_id").distinct()), "phrase")
        .select(*DOC_KEY_COLUMNS, "item_id", lit(1.0).alias("containment"))
    )


def _build_signatures(
    item_shingles: DataFrame, sizes: DataFrame, params: ContainmentParams
) -> DataFrame:
    """Return one row per ``item`` and signature ``hash``, with the ``min_hits`` a candidate needs.

    Hashes shared by multiple items, such as those from a question template, are ranked last.
    Otherwise every document containing the template would be a candidate for all of those items.
    """
    upper_bound = F.pow(2, ceil(log2("size"))).cast("bigint")
    signature_length = least(
        "size", upper_bound - params.needed(upper_bound) + params.min_hits
    )
    max_missing = col("size") - params.needed(col("size"))
    item_thresholds = sizes.withColumns(
        {
            "length": signature_length,
            "min_hits": signature_length - max_missing,
            "min_doc_size": params.needed(shiftright(upper_bound, 1)),
        }
    )
    hash_counts = item_shingles.groupBy("hash").count()
    rank = row_number().over(
        Window.partitionBy("item").orderBy("count", "hash", "shingle")
    )
    return (
        join_summary(item_shingles, hash_counts, ["hash"], BROADCAST_THRESHOLD_BYTES)
        .withColumn("rank", rank)
        .join(item_thresholds, "item")
        .filter("rank <= length")
        .select("hash", "item", "size", "rank", "min_hits", "min_doc_size")
    )


def _find_candidates(
    docs: DataFrame, signatures: DataFrame, params: ContainmentParams
) -> DataFrame:
    index = lookup_side(signatures)
    max_hash = index.agg(F.max("hash")).first()[0]
    return (
        _explode_shingles(docs, [col("doc_id"), text_key()], params.shingle_words)
        .filter(col("hash") <= lit(max_hash))
        .select(*DOC_KEY_COLUMNS, "hash", "doc_size")
        .join(index, "hash")
        .filter("doc_size >= min_doc_size")
        .groupBy(*DOC_KEY_COLUMNS, "item", "size", "min_hits")
        .agg(size(collect_set("rank")).alias("hits"))
        .filter("hits >= min_hits")
        .select(*DOC_KEY_COLUMNS, "item", "size")
    )


def _explode_shingles(
    texts: DataFrame, keys: list[Column], width: int, pattern: str = _WORD_PATTERN
) -> DataFrame:
    """Return one row per ``shingle``, with its position (``place``), ``hash`` and ``doc_size``."""
    num_shingles = size("words") - width + 1
    # Use explode_outer so the optimizer does not infer a filter that tokenizes each text again.
    positions = explode_outer(
        when(num_shingles > 0, sequence(lit(0), num_shingles - 1))
    )
    words = [col("words")[col("place") + offset] for offset in range(width)]
    return (
        texts.select(*keys, _tokenize(pattern).alias("words"))
        .withColumn("place", positions)
        .filter(col("place").isNotNull())
        .withColumns(
            {
                "shingle": concat_ws(" ", *words),
                "hash": xxhash64(*words),
                "doc_size": num_shingles,
            }
        )
        .drop("words")
    )


def _tokenize(pattern: str = _WORD_PATTERN) -> Column:
    return matches(lower(sanitize_text()), pattern)
