"""Small test corpora for the corpus operators. All text is synthetic."""

from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

COMMON_WORDS = "the of and to in a is that it for".split()
SYLLABLES = "ba ne ti ro lu ka me si do fu ga re vi lo".split()

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "size shard slot count rank text_key score verdict spans words hash item node bucket page"
    " start bytes group ids digest license row identity kept"
).split()


def words(rng: Random, num_words: int) -> list[str]:
    """Generate synthetic words, about a third of them drawn from ``COMMON_WORDS``."""
    return [
        (
            rng.choice(COMMON_WORDS)
            if rng.random() < 1 / 3
            else "".join(rng.choices(SYLLABLES, k=3))
        )
        for _ in range(num_words)
    ]


def generate_text(rng: Random, num_words: int) -> str:
    """Generate synthetic text in ten-word sentences."""
    tokens = words(rng, num_words)
    return " ".join(
        " ".join(tokens[i : i + 10]).capitalize() + "." for i in range(0, num_words, 10)
    )


def table(
    spark: SparkSession, rows: Iterable[tuple], **column_types: pa.DataType
) -> DataFrame:
    """Create a DataFrame with three partitions from row tuples."""
    records = [dict(zip(column_types, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, pa.schema(column_types))
    ).repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns to check that operators handle name collisions and dotted names."""
    return df.withColumns(
        {name: lit("extra") for name in [*CLASHING_COLUMNS, "odd.name"]}
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from rows of ``doc_id, text`` and optional ``lang, source``."""
    string = pa.string()
    docs_df = table(
        spark, rows, doc_id=pa.int64(), text=string, lang=string, source=string
    )
    return with_clashing_columns(
        docs_df.withColumn("n_chars", length("text").cast("bigint"))
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, blank and very long text, duplicate rows and conflicting IDs."""
    rng = Random(99)
    duplicate_row = (9005, generate_text(rng, 40))
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\n\x0b\r "),
        (9003, "naïve 🙂 字\x00 ΣΑΣ İ\xa0x"),
        (9004, generate_text(rng, 30_000)),
        duplicate_row,
        duplicate_row,
        (9006, generate_text(rng, 30)),
        (9006, generate_text(rng, 30)),
        (None, generate_text(rng, 30)),
        (None, generate_text(rng, 30)),
        (None, None),
    ]


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows for comparison, using ``repr`` as a null-safe sort key."""
    return sorted(map(tuple, rows), key=repr)
