"""Detect licenses by normalizing text, hashing it and looking up the digest in a catalogue.

Normalization lowercases the text, standardizes spelling variants, and strips copyright lines, list
numbers, punctuation and whitespace. The full text is looked up to match license files, and each
line is looked up to match notices within longer documents. Any other change in wording produces a
different digest, so a modified license never matches the original.
"""

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    col,
    collect_set,
    concat,
    lit,
    lower,
    posexplode_outer,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    transform,
    when,
)

from slotcast.llm.corpus import let, lookup_side, sanitize_text
from slotcast.llm.license_texts import iter_license_texts

# Spelling variant -> canonical form. Variants are matched as word prefixes.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "copyright owner": "copyright holder",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "labelled": "labeled",
    "labour": "labor",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "sublicenc": "sublicens",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

_DECORATION_PATTERN = r"[^\p{L}\p{N}\n(©]*+"
_COPYRIGHT_LINE_PATTERN = (
    r"(?:copyright\h*+(?:\(c\)|[©\d<\[{])|©|\(c\)\h*+\d{4})[^\n]*+"
    rf"(?:\n{_DECORATION_PATTERN}all rights reserved{_DECORATION_PATTERN}$)?"
)
_LIST_NUMBER_PATTERN = r"\(?(?:\d{1,2}|[a-h])[.)](?=\h)"


def build_default_catalogue(spark: SparkSession) -> DataFrame:
    """Return ``license`` and ``text`` for short licenses, standard headers and one-line notices."""
    licenses, texts = zip(*iter_license_texts())
    return spark.createDataFrame(pa.table({"license": licenses, "text": texts}))


def read_catalogue(spark: SparkSession, directory: str) -> DataFrame:
    """Read a catalogue from a directory with one ``LICENSE_NAME.txt`` file per license."""
    license_id = regexp_replace("_metadata.file_name", r"\.txt$", "")
    files = spark.read.text(directory, wholetext=True, pathGlobFilter="*.txt")
    return files.select(license_id.alias("license"), col("value").alias("text"))


def scan_licenses(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Return the ``digest`` of each document's normalized text and its matching licenses.

    ``text_license`` is the license matching the full text, or null. ``licenses`` is a sorted array
    of all licenses matching the full text or a complete line. If two catalogue licenses have the
    same text, the first by name is used.

    Null text is treated as empty and matches no license. Rows are deduplicated by ``doc_id``
    (nullable) and normalized text. Other columns are ignored.
    """
    if catalogue is None:
        catalogue = build_default_catalogue(docs.sparkSession)
    license_lookup = lookup_side(
        catalogue.select(
            "license",
            _compute_digest(_normalize_text(sanitize_text())).alias("part_digest"),
        )
        .filter(col("part_digest") != _compute_digest(lit("")))
        .groupBy("part_digest")
        .agg(F.min("license").alias("license"))
    )

    def hash_text_and_lines(text: Column) -> Column:
        return array_prepend(
            transform(split(text, "\n"), _compute_digest), _compute_digest(text)
        )

    is_full_text = col("part") == 0
    return (
        docs.select(
            "doc_id",
            let(_normalize_text(sanitize_text()), hash_text_and_lines).alias("digests"),
        )
        .select(
            "doc_id",
            col("digests")[0].alias("digest"),
            posexplode_outer("digests").alias("part", "part_digest"),
        )
        .join(license_lookup, "part_digest", "left")
        .filter(is_full_text | col("license").isNotNull())
        .groupBy("doc_id", "digest")
        .agg(
            F.max(when(is_full_text, col("license"))).alias("text_license"),
            sort_array(collect_set("license")).alias("licenses"),
        )
    )


def _normalize_text(text: Column) -> Column:
    """Normalize text for hashing, preserving spaces and line breaks between words."""

    def replace_variant(words: Column, variant: str) -> Column:
        pattern = r"(?<![^ \n])" + variant.replace(" ", r"\s++")
        return regexp_replace(words, pattern, EQUIVALENT_SPELLINGS[variant])

    def normalize_spelling(words: Column) -> Column:
        # A single regex pre-check lets most texts skip the per-variant replacement passes.
        first_words = "|".join(variant.split()[0] for variant in EQUIVALENT_SPELLINGS)
        has_variant = concat(lit(" "), words).rlike(rf"[ \n](?:{first_words})")
        return when(
            has_variant, reduce(replace_variant, EQUIVALENT_SPELLINGS, words)
        ).otherwise(words)

    prefix_pattern = rf"(?md)^{_DECORATION_PATTERN}(?:{_COPYRIGHT_LINE_PATTERN}|{_LIST_NUMBER_PATTERN})"
    cleaned = replace(
        regexp_replace(lower(text), prefix_pattern, ""), lit(" & "), lit(" and ")
    )
    return let(
        regexp_replace(cleaned, r"[^a-z \n\p{L}\p{N}]++", " "), normalize_spelling
    )


def _compute_digest(words: Column) -> Column:
    return sha2(replace(replace(words, lit(" ")), lit("\n")), 256)
