"""Tests for the clause grammar and its learned lexicon. All abusive text here is synthetic."""

from random import Random

import pyarrow as pa
import pytest

from slotcast.llm import clause_grammar as grammar
from slotcast.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from tests.compare import rows
from tests.llm.samples import documents, make_edge_case_rows, generate_text, table

SENTENCES = {
    "You are an idiot.": True,
    "Idiot, that is what you are": True,
    "You are not an idiot.": False,
    "You aren’t an idiot.": False,
    "I do not know you, but you are a moron.": True,
    "She said you are an idiot.": False,
    'The words "you idiot" are rude.': False,
    "The Idiot is a novel. You should read it.": False,
    "I will kill you!": True,
    "Ich werde dich töten": True,
    "I will never hurt you.": False,
    "You should kill the process.": False,
    "Smoking can kill you.": False,
}


def labels(spark, label_rows):
    return table(spark, label_rows, doc_id=pa.int64(), toxic=pa.int64())


def test_toxicity_depends_on_clause_context(spark):
    scores = score_toxicity(documents(spark, enumerate(SENTENCES)), ToxicityModel())
    predictions = [score >= 0.5 for _, score in rows(scores, "doc_id", "score")]
    assert dict(zip(SENTENCES, predictions)) == SENTENCES


def test_composed_transducers_multiply_weights():
    clause = [
        grammar.REPORT,
        grammar.NEGATION,
        grammar.INSULT,
        grammar.INSULT,
        grammar.TARGET,
    ]
    first, second = grammar.build_abuse_grammar().matched_clauses(
        [*clause, grammar.END, grammar.INSULT]
    )
    scale = (
        grammar.REPORTED_SPEECH_WEIGHT
        * grammar.NEGATION_WEIGHT
        * grammar.TARGETED_WEIGHT
    )
    assert [weight for *_, weight in first] == pytest.approx(
        [scale, scale * grammar.REPEATED_INSULT_WEIGHT]
    )
    assert second == [(6, grammar.ABUSE, 1.0)]


def test_learned_insults_generalize_to_unseen_suffixes(spark):
    rng = Random(1)

    def make_text(is_toxic, suffixes):
        parts = [generate_text(rng, 30) for _ in range(3)]
        return (f" zorbl{rng.choice(suffixes)} " if is_toxic else " ").join(parts)

    train_rows = [
        (doc_id, make_text(doc_id % 5 == 0, "aeiou")) for doc_id in range(200)
    ]
    train_labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(200)]
    edge_case_labels = [(None, 1), (1, None), (5, 0), (5, 1), (9000, 1), (777, 1)]
    docs = documents(spark, train_rows + make_edge_case_rows())
    model = train_toxicity(docs, labels(spark, train_labels + edge_case_labels))

    test_df = documents(
        spark, [(doc_id, make_text(doc_id % 2, "xyz")) for doc_id in range(40)]
    )
    filtered_df = drop_toxic(test_df, model)
    assert filtered_df.columns == test_df.columns
    assert rows(filtered_df, "doc_id") == [(doc_id,) for doc_id in range(0, 40, 2)]


@pytest.mark.parametrize("known", [[], [(9003, 1)], [(9003, 1), (9005, 0), (9004, 0)]])
def test_edge_case_rows_score_low_with_few_or_no_labels(spark, known):
    docs = documents(spark, make_edge_case_rows())
    scores = rows(
        score_toxicity(docs, train_toxicity(docs, labels(spark, known))), "score"
    )
    assert len(scores) == len(make_edge_case_rows())
    assert all(0 < score < 0.5 for (score,) in scores)
