"""Quality filtering by Jensen-Shannon distance between a document and its language profile.

Two histograms per document are compared with the profile for its language. The character class
histogram detects all-caps text, symbols and tables. The common word histogram detects keyword
lists and text in another language. All logic is implemented as native Spark expressions.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    asc_nulls_first,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    explode,
    get,
    inline,
    least,
    length,
    lit,
    log2,
    lower,
    median,
    nvl2,
    octet_length,
    pmod,
    regexp_replace,
    replace,
    row_number,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from slotcast.llm.corpus import (
    WORD_PATTERN,
    let,
    lookup_side,
    matches,
    materialize,
    sanitize_text,
)

# The histogram has three more bins: the letters a to z, the space, and all remaining characters.
RARE_CHAR_CLASSES = (
    r"\p{Ll}",
    r"\p{Lu}",
    r"\p{Lo}\p{M}",
    r"\p{N}",
    r"\t-\r",
    r".,;:",
    r"!?",
)
CHARACTER_BINS = len(RARE_CHAR_CLASSES) + 3

REPEAT_WINDOW = 8
ANY_LANGUAGE = "*"
NUM_COMMON_WORDS = 16
MIN_DOCUMENTS = 10


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to pass the quality filter."""

    min_words: int = 20
    max_repeat_percent: int = 30
    max_char_distance: float = 0.17
    max_word_distance: float = 0.25
    # Below these lengths a histogram is unreliable, so its distance check is skipped.
    min_chars_judged: int = 100
    min_words_judged: int = 50
    # Thresholds are relaxed by this multiple of the divergence expected from sampling noise.
    noise_allowance: float = 2.0


def build_language_profiles(
    docs: DataFrame,
    num_common_words: int = NUM_COMMON_WORDS,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Build a profile per ``lang`` with ``char_shares``, ``common_words`` and ``word_shares``.

    All documents are included. Each character share is the median over distinct documents, which
    makes it robust to junk and duplicates. The language ``*`` holds the character shares across all
    documents. Languages with fewer than ``min_documents`` distinct texts get no profile.
    """
    char_counts = let(
        sanitize_text(),
        lambda text: let(_strip_common_chars(text), partial(_count_char_classes, text)),
    )
    char_counts_df = docs.select(
        col("lang").cast("string"), char_counts.alias("char_counts")
    )
    word_profiles = _build_word_profiles(docs, num_common_words)
    return _build_char_profiles(char_counts_df, min_documents).join(
        word_profiles, "lang", "left"
    )


def evaluate_quality(
    docs: DataFrame,
    profiles: DataFrame | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return quality metrics, distances and a ``kept`` flag for each row of ``docs``.

    If ``profiles`` is omitted, they are derived from ``docs`` as in ``build_language_profiles``,
    and character counts are computed once and reused for both profiling and evaluation.

    ``base_failed`` flags texts with too few words or too many words in repeated windows; a null
    text has no words. A distance is null if the text is too short. A document whose language is
    null or has no profile gets only a character distance, measured against the ``*`` profile.
    Rows are evaluated independently, so ids may be duplicated or null. Other columns are ignored.
    """
    if profiles is None:
        word_profiles = materialize(_build_word_profiles(docs, NUM_COMMON_WORDS))
        metrics_df = materialize(_compute_doc_metrics(docs, word_profiles))
        char_profiles = _build_char_profiles(metrics_df, MIN_DOCUMENTS)
        profiles = char_profiles.join(word_profiles, "lang", "left")
    else:
        profiles = materialize(profiles)
        metrics_df = _compute_doc_metrics(docs, profiles)

    total_chars = _array_sum(col("char_counts"))
    total_words = _array_sum(col("word_counts"))
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    scored_df = _join_language_profiles(metrics_df, profiles).withColumns(
        {
            "base_failed": (col("n_words") < rules.min_words) | is_repetitive,
            "char_distance": when(
                total_chars >= rules.min_chars_judged,
                jensen_shannon_distance(col("char_counts"), col("char_shares")),
            ),
            "word_distance": when(
                total_words >= rules.min_words_judged,
                jensen_shannon_distance(col("word_counts"), col("word_shares")),
            ),
        }
    )

    def exceeds_threshold(prefix: str, threshold: float, sample_size: Column) -> Column:
        sampling_noise = try_divide(
            size(f"{prefix}_counts") - 1, 8 * math.log(2) * sample_size
        )
        adjusted_threshold = sqrt(threshold**2 + rules.noise_allowance * sampling_noise)
        return coalesce(col(f"{prefix}_distance") > adjusted_threshold, lit(False))

    is_rejected = (
        col("base_failed")
        | exceeds_threshold("char", rules.max_char_distance, total_chars)
        | exceeds_threshold("word", rules.max_word_distance, total_words)
    )
    return scored_df.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        "base_failed",
        (~is_rejected).alias("kept"),
        "char_distance",
        "word_distance",
    )


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Return the distance (0 to 1) between histograms of any scale; null if one is null or empty."""

    def kl_term(probability: Column, mean: Column) -> Column:
        return when(probability == 0, 0.0).otherwise(
            probability * log2(try_divide(probability, mean))
        )

    terms = zip_with(
        _normalize_counts(left),
        _normalize_counts(right),
        lambda p, q: (kl_term(p, (p + q) / 2) + kl_term(q, (p + q) / 2)) / 2,
    )
    return sqrt(F.abs(_array_sum(terms)))


def _compute_doc_metrics(docs: DataFrame, word_profiles: DataFrame) -> DataFrame:
    """Compute the per-document metrics required by the quality rules."""
    # Using a generator ensures each metric is computed once, however often it is referenced.
    metrics = inline(array(_compute_text_metrics(col("text"), col("common_words"))))
    return (
        docs.select("doc_id", col("lang").cast("string"), sanitize_text().alias("text"))
        .join(lookup_side(word_profiles.select("lang", "common_words")), "lang", "left")
        .select("doc_id", "lang", metrics)
    )


def _join_language_profiles(metrics_df: DataFrame, profiles: DataFrame) -> DataFrame:
    profiles = lookup_side(profiles.select("lang", "char_shares", "word_shares"))
    known_languages = profiles.select("lang", col("lang").alias("known_lang"))
    return (
        metrics_df.join(known_languages, "lang", "left")
        .withColumn("lang", coalesce("known_lang", lit(ANY_LANGUAGE)))
        .join(profiles, "lang", "left")
    )


def _build_char_profiles(char_counts_df: DataFrame, min_documents: int) -> DataFrame:
    counts = col("char_counts")
    # Rounding to thousandths caps the exact median at 1,001 counters, regardless of row count.
    thousandths = transform(
        _normalize_counts(counts), lambda share: F.round(1000 * share)
    )
    languages = array_distinct(array_compact(array("lang", lit(ANY_LANGUAGE))))
    medians = [
        median(col("thousandths")[index]) / 1000 for index in range(CHARACTER_BINS)
    ]
    # Empty texts have null shares, so both the medians and this count ignore them.
    n_documents = F.count(col("thousandths")[0])
    return (
        char_counts_df.select("lang", counts)
        .distinct()
        .select(explode(languages).alias("lang"), thousandths.alias("thousandths"))
        .groupBy("lang")
        .agg(array(*medians).alias("char_shares"), n_documents.alias("n_documents"))
        .filter(col("n_documents") >= min_documents)
    )


def _build_word_profiles(docs: DataFrame, num_common_words: int) -> DataFrame:
    # A null sentinel carries each document's word count, so one aggregation also yields the total.
    word_counts_df = (
        docs.select(
            col("lang").cast("string"), _extract_words(sanitize_text()).alias("words")
        )
        .filter(col("lang") != ANY_LANGUAGE)
        .select(
            "lang",
            size("words").alias("length"),
            explode(array_append("words", lit(None).cast("string"))).alias("word"),
        )
        .groupBy("lang", "word")
        .agg(F.sum(nvl2("word", lit(1), "length")).alias("count"))
    )
    rank_window = Window.partitionBy("lang").orderBy(
        desc("count"), asc_nulls_first("word")
    )
    top_words_df = (
        word_counts_df.withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= num_common_words + 1)
        .groupBy("lang")
        .agg(sort_array(collect_list(struct("rank", "word", "count"))).alias("ranked"))
    )
    top_words = F.slice("ranked", 2, num_common_words)
    return top_words_df.select(
        "lang",
        top_words["word"].alias("common_words"),
        _normalize_counts(
            _append_remainder(top_words["count"], col("ranked")[0]["count"])
        ).alias("word_shares"),
    )


def _compute_text_metrics(text: Column, common_words: Column) -> Column:
    def build_metrics(words: Column, rest: Column) -> Column:
        lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": length(array_join(matches(rest, "[#*$%&|<>]+"), "")),
            "n_dup_lines": let(
                lines, lambda arr: size(arr) - size(array_distinct(arr))
            ),
            "n_repeat_words": _count_words_in_repeated_windows(words),
        }
        return struct(
            *[count.cast("bigint").alias(name) for name, count in counts.items()],
            _count_char_classes(text, rest).alias("char_counts"),
            _count_common_words(text, common_words).alias("word_counts"),
        )

    return let(
        matches(text, WORD_PATTERN),
        lambda words: let(_strip_common_chars(text), partial(build_metrics, words)),
    )


def _strip_common_chars(text: Column) -> Column:
    """Remove a to z and spaces, which make up most text, to speed up counting the other classes."""
    return regexp_replace(text, "[a-z ]+", "")


def _count_char_classes(text: Column, rest: Column) -> Column:
    n_spaces = octet_length(text) - octet_length(replace(text, lit(" ")))
    rare_counts = [
        length(regexp_replace(rest, f"[^{char_class}]+", ""))
        for char_class in RARE_CHAR_CLASSES
    ]
    return concat(
        _append_remainder(array(n_spaces), length(text) - length(rest)),
        _append_remainder(array(*rare_counts), length(rest)),
    )


def _count_common_words(text: Column, common_words: Column) -> Column:
    def build_histogram(words: Column) -> Column:
        total = size(words)
        counts = transform(
            common_words, lambda word: total - size(array_remove(words, word))
        )
        return _append_remainder(counts, total)

    return let(_extract_words(text), build_histogram)


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Count words covered by repeated windows, comparing text only for duplicate hashes."""

    def build_window(start: Column) -> Column:
        window = concat_ws(
            " ", *[words[start + offset] for offset in range(REPEAT_WINDOW)]
        )
        return struct(window.alias("window"), start.alias("start"))

    def count_newly_covered(starts: Column) -> Column:
        width = lit(REPEAT_WINDOW)
        return transform(
            starts, lambda start, i: least(start - get(starts, i - 1), width)
        )

    def count_repeated_words(hashes: Column) -> Column:
        # Pack each window's hash and start into one long, since longs sort faster than structs.
        packed = transform(
            hashes, lambda hash_code, start: shiftleft(hash_code, 32) + start
        )
        candidates = _find_duplicate_entries(
            packed, lambda entry: shiftright(entry, 32)
        )
        starts = transform(
            candidates, lambda entry: pmod(entry, lit(2**32)).cast("int")
        )
        duplicates = _find_duplicate_entries(
            transform(starts, build_window), lambda entry: entry["window"]
        )
        n_covered = _array_sum(
            let(sort_array(duplicates["start"]), count_newly_covered)
        )
        return when(size(array_distinct(hashes)) < size(hashes), n_covered).otherwise(0)

    return when(
        size(words) > REPEAT_WINDOW, let(_hash_windows(words), count_repeated_words)
    ).otherwise(0)


def _hash_windows(words: Column) -> Column:
    """Hash each sliding window by combining pairs, doubling the width from 1 to 2, 4 and 8 words."""

    def double_width(hashes: Column, width: int) -> Column:
        return let(
            hashes,
            lambda arr: zip_with(
                arr, F.slice(arr, width + 1, size(arr)), lambda a, b: xxhash64(a, b)
            ),
        )

    hashes = words
    for step in range(int(math.log2(REPEAT_WINDOW))):
        hashes = double_width(hashes, 2**step)
    return F.slice(hashes, 1, size(words) - REPEAT_WINDOW + 1)


def _find_duplicate_entries(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return all entries with a duplicate key. Entries must sort by their key first."""

    def filter_duplicates(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: (key(entry) == key(get(sorted_entries, i - 1)))
            | (key(entry) == key(get(sorted_entries, i + 1))),
        )

    return let(sort_array(entries), filter_duplicates)


def _extract_words(text: Column) -> Column:
    # Listing a-z first skips the Unicode category lookup for most characters.
    return matches(lower(text), r"[a-z\p{L}\p{M}]+")


def _append_remainder(counts: Column, total: Column) -> Column:
    """Append a bin holding ``total`` minus the sum of ``counts``."""
    return let(
        counts.cast("array<double>"),
        lambda arr: array_append(arr, total - _array_sum(arr)),
    )


def _normalize_counts(counts: Column) -> Column:
    def normalize(arr: Column) -> Column:
        return let(
            _array_sum(arr),
            lambda total: transform(arr, lambda n: try_divide(n, total)),
        )

    return let(counts, normalize)


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)
