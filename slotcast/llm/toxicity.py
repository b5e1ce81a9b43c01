"""Toxicity scoring with a weighted finite-state grammar and a lexicon learned from labels.

The lexicon maps words to grammar symbols and assigns weights to insults. The grammar scales each
insult or threat by its context in the clause. A text's evidence ``e`` is the total weight of its
matched clauses, and its score is ``1 - exp(-e)``: the probability that at least one is abusive.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    arrow_udf,
    col,
    concat,
    count,
    count_if,
    crc32,
    explode,
    left,
    lit,
    lower,
    sqrt,
    when,
    xxhash64,
)

from slotcast.llm import clause_grammar as grammar
from slotcast.llm.batches import map_rows
from slotcast.llm.corpus import lookup_side, matches, materialize, sanitize_text

# Default insults for any corpus. One alone is toxic only with a target, unless training reweights it.
COMMON_INSULTS = "idiot moron imbecile asshole bastard scumbag arschloch connard crétin idiota imbécil"
COMMON_INSULT_WEIGHT = 0.45

# A lexicon term is either a whole word or a stem of one of these lengths followed by the wildcard.
STEM_LENGTHS = range(3, 9)
STEM_WILDCARD = "*"
WORD_CACHE_SIZE = 200_000
# Text length is normalized to paragraphs of this size, with a minimum of 1.
PARAGRAPH_CHARS = 400
THRESHOLD = 0.5
NUM_FOLDS = 5

_WORD_PATTERN = r"[\p{L}\p{M}]+(?:'(?:t|re|ll)\b)?"
_TOKEN_PATTERN = _WORD_PATTERN + r'|[.!?;\n"“”„«»]'


@dataclass(frozen=True)
class ToxicityModel:
    """Weights for insult ``terms``, plus the ``baseline`` evidence given to any text, even empty.

    Insult weights are divided by text length to the power of ``dilution``. Threat weights are not.
    """

    terms: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(
            COMMON_INSULTS.split(), COMMON_INSULT_WEIGHT
        )
    )
    baseline: float = 0.01
    dilution: float = 0.0


@dataclass(frozen=True)
class TrainingParams:
    """Training hyperparameters. The ``max_*`` limits also bound the data collected to the driver."""

    max_examples: int = 20_000
    max_terms: int = 2_000
    # Minimum count and fraction of a term's occurrences that must be in toxic examples.
    min_toxic_count: int = 2
    min_precision: float = 0.5
    # Regularization: a pseudo-count of non-toxic occurrences added to each term.
    penalty: float = 2.0
    iterations: int = 40
    # Length normalization exponent: 0 scores insult count and 1 scores insult density.
    # Intermediate values keep an isolated word from flagging a long document.
    dilution: float = 0.5


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the test fold, based on the CRC32 of its decimal string."""
    return crc32(col("doc_id").cast("string").cast("binary")) % NUM_FOLDS == 0


def train_toxicity(
    docs: DataFrame, labels: DataFrame, params: TrainingParams = TrainingParams()
) -> ToxicityModel:
    """Learn insult weights from the documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    At most ``max_examples`` labels are used, sampled by a hash of the ID. Null IDs and labels are
    skipped, and an ID with several labels takes the maximum. Unless both classes are present, this
    returns the default model, which contains only the common insults.
    """
    sampled_labels = lookup_side(
        labels.select("doc_id", col("toxic").cast("int"))
        .dropna()
        .groupBy("doc_id")
        .agg((F.max("toxic") > 0).alias("toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(params.max_examples)
    )
    examples = materialize(
        docs.select("doc_id", sanitize_text().alias("text"))
        .join(sampled_labels, "doc_id")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
    )
    class_counts = Counter(dict(examples.groupBy("toxic").count().collect()))
    if len(class_counts) < 2:
        return ToxicityModel()
    terms = _select_candidate_terms(
        examples, class_counts[True] / class_counts.total(), params
    )
    *weights, baseline = _fit_weights(
        _compute_exposures(examples, terms), len(terms), params
    )
    learned_terms = {
        term: weight for term, weight in zip(terms, weights) if weight >= 0.01
    }
    return ToxicityModel(
        {**ToxicityModel().terms, **learned_terms}, baseline, params.dilution
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return a ``score`` from 0 to 1 and the matched ``n_clauses`` for each row of ``docs``.

    The score depends only on the text. Null, empty or unmatched text gets the model's minimum score.
    IDs may be duplicated or null, and other columns are ignored.
    """
    return docs.select("doc_id", _predict_toxicity(model).alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score below the threshold, unchanged."""
    return docs.filter(_predict_toxicity(model)["score"] < threshold)


class ClauseParser:
    """Parses text with the abuse grammar, treating the given terms as insults."""

    def __init__(self, terms: Iterable[str]):
        self._terms = frozenset(terms)
        self._grammar = grammar.build_abuse_grammar()
        self._tokens = regex.compile(_TOKEN_PATTERN).findall
        self._function_words = {"\n": grammar.END} | {
            word: symbol
            for symbol, words in grammar.FUNCTION_WORDS.items()
            for word in words.split()
        }
        self._symbol = lru_cache(WORD_CACHE_SIZE)(self._look_up)

    def clauses(self, text: str) -> Iterator[list[tuple[str | None, float]]]:
        """Yield each matched clause's (term, grammar weight) pairs. The term is None for a threat."""
        tokens = self._tokens(text.lower().replace("’", "'"))
        symbols = bytes(map(self._symbol, tokens))
        if grammar.INSULT in symbols or grammar.HARM in symbols:
            for hits in self._grammar.matched_clauses(symbols):
                yield [
                    (term, weight)
                    for idx, kind, weight in hits
                    for term in (
                        [None]
                        if kind == grammar.THREAT
                        else self._terms_of(tokens[idx])
                    )
                ]

    def _look_up(self, token: str) -> int:
        if token in self._function_words:
            return self._function_words[token]
        return grammar.INSULT if self._terms_of(token) else grammar.WORD

    def _terms_of(self, word: str) -> list[str]:
        stems = [
            word[:length] + STEM_WILDCARD
            for length in STEM_LENGTHS
            if length <= len(word)
        ]
        return [term for term in (word, *stems) if term in self._terms]


def _predict_toxicity(model: ToxicityModel) -> Column:
    @arrow_udf("score double, n_clauses bigint")
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        parser = ClauseParser(model.terms)
        for texts in batches:
            evidence = np.full(len(texts), model.baseline)
            clause_counts = np.zeros(len(texts), np.int64)
            scales = _normalize_lengths(pc.utf8_length(texts)) ** -model.dilution
            for idx, text in enumerate(texts):
                for clause in parser.clauses(text.as_py()):
                    clause_counts[idx] += 1
                    for term, weight in clause:
                        evidence[idx] += weight * (
                            model.terms[term] * scales[idx] if term else 1
                        )
            yield pa.StructArray.from_arrays(
                [-np.expm1(-evidence), clause_counts], ["score", "n_clauses"]
            )

    return score_batches(sanitize_text())


def _select_candidate_terms(
    examples: DataFrame, toxic_rate: float, params: TrainingParams
) -> list[str]:
    """Return the words and stems most strongly associated with toxic examples."""
    word = col("word")
    stems = [
        when(
            F.length(word) >= length,
            concat(left(word, lit(length)), lit(STEM_WILDCARD)),
        )
        for length in STEM_LENGTHS
    ]
    words = array_distinct(matches(lower("text"), _WORD_PATTERN))
    association_score = (col("in_toxic") - toxic_rate * col("in_all")) / sqrt("in_all")
    top_terms = (
        examples.select(explode(words).alias("word"), "toxic")
        .groupBy("word")
        .agg(count_if("toxic").alias("in_toxic"), count("*").alias("in_all"))
        .withColumn("term", explode(array_compact(array(word, *stems))))
        .groupBy("term")
        .agg(F.sum("in_toxic").alias("in_toxic"), F.sum("in_all").alias("in_all"))
        .filter(col("in_toxic") >= params.min_toxic_count)
        .filter(col("in_toxic") >= params.min_precision * col("in_all"))
        .orderBy(association_score.desc(), "term")
        .limit(params.max_terms)
    )
    return [row.term for row in top_terms.collect()]


def _compute_exposures(examples: DataFrame, terms: list[str]) -> pa.Table:
    """Return each example's label and its total grammar weight per term.

    An extra intercept term, present once in every example, represents the baseline.
    """
    term_ids = {term: idx for idx, term in enumerate(terms)}

    def sum_term_weights(rows: Iterator[tuple]) -> Iterator[tuple]:
        parser = ClauseParser(terms)
        for key, text, is_toxic in rows:
            totals = Counter({len(terms): 1.0})
            for term, weight in chain.from_iterable(parser.clauses(text)):
                if term is not None:
                    totals[term_ids[term]] += weight
            yield key, is_toxic, len(text), list(totals), list(totals.values())

    keyed_examples = examples.select(xxhash64("text"), "text", "toxic")
    schema = "key bigint, toxic boolean, n_chars bigint, terms array<int>, amounts array<double>"
    return map_rows(keyed_examples, sum_term_weights, schema).toArrow().sort_by("key")


def _fit_weights(
    exposures: pa.Table, num_terms: int, params: TrainingParams
) -> list[float]:
    """Fit weights by expectation-maximization, attributing each toxic label across its terms."""
    example_ids = pc.list_parent_indices(exposures["terms"].combine_chunks()).to_numpy()
    term_ids, amounts = (
        pc.list_flatten(exposures[name]).to_numpy() for name in ("terms", "amounts")
    )
    scales = _normalize_lengths(exposures["n_chars"]) ** -params.dilution
    amounts = np.where(term_ids < num_terms, amounts * scales[example_ids], 1)
    is_toxic = exposures["toxic"].to_numpy()
    occurrences = np.bincount(term_ids, amounts, num_terms + 1) + params.penalty
    weights = np.full(num_terms + 1, 0.1)
    for _ in range(params.iterations):
        scores = np.maximum(
            -np.expm1(-np.bincount(example_ids, amounts * weights[term_ids])), 1e-12
        )
        weights *= (
            np.bincount(
                term_ids, amounts * (is_toxic / scores)[example_ids], num_terms + 1
            )
            / occurrences
        )
    return weights.tolist()


def _normalize_lengths(n_chars: pa.Array) -> np.ndarray:
    return np.maximum(n_chars.to_numpy() / PARAGRAPH_CHARS, 1)
