"""Test the secret scanner's combined automaton against Python's ``re``. All credentials are fake."""

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from slotcast.llm.automata import compile_patterns
from slotcast.llm.secret_scan import RULES, compile_rules, find_secrets, redact_secrets
from tests.compare import records, rows
from tests.llm.samples import documents, make_edge_case_rows, sort_rows

TEXT_FRAGMENTS = [
    *(
        "ToKen",
        "secret",
        "api_key",
        "APIKEY",
        "passwd",
        "=",
        ":",
        " ",
        '"',
        "'",
        "\n",
        "é",
        "🙂",
    ),
    *(
        "AKIA",
        "Z9Z9Z9",
        "0123456789abcdef",
        "x" * 600,
        "ghp_",
        "Bearer ",
        "eyJa.",
        "://u",
        "@",
    ),
    *(
        "token=",
        "-----BEGIN RSA PRIVATE KEY-----",
        "-----END PRIVATE KEY-----",
        "toKen=",
    ),
]


def plain_spans(text, whole_kinds=()):
    spans = sorted(
        (match.start(group), rule_index, match.end(group))
        for rule_index, rule in enumerate(RULES)
        for match in re.finditer(rule.pattern, text, re.ASCII)
        if len(match[match.re.groups]) >= rule.min_length
        for group in [0 if rule.kind in whole_kinds else match.re.groups]
    )
    return [(RULES[rule_index].kind, start, end) for start, rule_index, end in spans]


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=8).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_single_pass_scan_matches_individual_regexes(texts):
    assert list(compile_rules(RULES).scan(pa.array(texts))) == [
        plain_spans(text) for text in texts
    ]


def test_match_below_min_length_still_consumes_input():
    texts = pa.array(
        ["token=secret: abcdefgh", "é secret: abcdefgh", "a" * 16, "a" * 16]
    )
    assert list(compile_rules(RULES).scan(texts)) == [[], [("assign", 10, 18)], [], []]


def test_equivalent_patterns_minimize_to_same_state_count():
    simple_dfa = compile_patterns(["[ab]+c"], anchored=True)
    equivalent_dfa = compile_patterns(["(?:a|b)[ab]*c|ac"], anchored=True)
    assert len(simple_dfa.transitions) == len(equivalent_dfa.transitions) == 4


@pytest.mark.parametrize("pattern", ["a*", r"(a)\1", "a(?=b)", "^a"])
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError):
        compile_patterns([pattern])


def test_redacts_secrets_and_preserves_other_text(spark):
    text_with_secrets = f"né token = \"{'ab12' * 10}\" and https://me:hunter2@example.org/ AKIA{'EXAMPLE0' * 2}"
    input_rows = [*make_edge_case_rows(), (1, text_with_secrets)]
    docs_df = documents(spark, input_rows)
    assert sort_rows(
        (row["doc_id"], [tuple(span.values()) for span in row["spans"]])
        for row in records(find_secrets(docs_df))
    ) == sort_rows((doc_id, plain_spans(text or "")) for doc_id, text in input_rows)

    expected_text = (
        'né token = "[REDACTED]" and https://me:[REDACTED]@example.org/ [REDACTED]'
    )
    redacted_df = redact_secrets(docs_df)
    assert redacted_df.dtypes == docs_df.dtypes and not plain_spans(expected_text)
    assert sort_rows(rows(redacted_df, "doc_id", "text", "n_chars")) == sort_rows(
        (doc_id, text, None if text is None else len(text))
        for doc_id, text in [*make_edge_case_rows(), (1, expected_text)]
    )
