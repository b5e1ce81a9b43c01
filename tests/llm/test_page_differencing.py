"""Test main text extraction on synthetic sites, with and without semantic markup."""

from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from slotcast.llm.alignment import find_lcs_indices
from slotcast.llm.html_lines import parse_lines
from slotcast.llm.page_differencing import extract_main_text, extract_main_lines
from tests.compare import rows
from tests.llm.samples import sort_rows, generate_text, table, with_clashing_columns

SEQUENCES = st.lists(st.integers(0, 4), max_size=14)


def run_text_extraction(spark, input_rows):
    pages_df = table(
        spark, input_rows, page_id=pa.int64(), url=pa.string(), html=pa.string()
    )
    return sort_rows(
        rows(extract_main_text(with_clashing_columns(pages_df)), "page_id", "text")
    )


def to_html_paragraphs(lines):
    return "".join(f"<p>{line}" for line in lines)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(SEQUENCES, SEQUENCES)
def test_alignment_is_longest_common_subsequence(left, right):
    lcs_lengths = [0] * (len(right) + 1)
    for left_value in left:
        prev_row = lcs_lengths.copy()
        for j, right_value in enumerate(right):
            lcs_lengths[j + 1] = max(
                lcs_lengths[j],
                prev_row[j + 1],
                prev_row[j] + (left_value == right_value),
            )
    indices = sorted(find_lcs_indices(left, right))
    right_iter = iter(right)
    assert len(indices) == lcs_lengths[-1]
    assert all(left[i] in right_iter for i in indices)


@pytest.mark.parametrize(
    ("html", "lines"),
    [
        ("<p>a &amp;lt;\n <b>b</b>c&#233;<br>d<p>1 < 2", ["a &lt; bcé", "d", "1 < 2"]),
        (
            '<title>t</title><script>"</p>"</script><!-- <p>x --><P title="a>b">c</i></div>',
            ["c"],
        ),
        ("<p>whole<script>cut off", ["whole"]),
        (
            "<header>h</header><nav>n</nav><p>a<aside>s</aside><form>f</form><footer>z",
            ["a"],
        ),
        (
            "<p>out<article><header><h1>T</h1></header><p>a<div id=comments><p>c",
            ["T", "a"],
        ),
        (
            "<article><p>a longer teaser</article><article><h1>T</h1><article>reply",
            ["T"],
        ),
        (
            '<div class="cookie-notice">c</div><p>a <button>like</button>b<p hidden>h',
            ["a b"],
        ),
        (
            '<div class="sidebar-layout"><main><h1>T</h1><ul><li>a<li><a href=x>more</a>',
            ["T", "a"],
        ),
        ("<div>" * 50_000 + "deep", ["deep"]),
        ("<a b='" * 50_000, []),
    ],
    ids=lambda value: str(value)[:30],
)
def test_single_page_extraction_uses_markup(html, lines):
    assert extract_main_lines(parse_lines(html), []) == (lines, 0)


def test_removes_per_section_boilerplate_without_semantic_markup(spark):
    rng, input_rows, expected = Random(1), [], []
    for host, section in [
        ("a.example", "news"),
        ("a.example", "shop"),
        ("b.example", "news"),
    ]:
        header, inline_boilerplate, footer = (generate_text(rng, 60) for _ in range(3))
        for _ in range(12):
            page_id = len(input_rows)
            article = [generate_text(rng, 20) for _ in range(rng.randint(1, 4))]
            html = (
                f"<div class=x><p>{header}</div><div class=y>{generate_text(rng, 8)}</div>"
                f"<div class=z>{to_html_paragraphs([article[0], inline_boilerplate, *article[1:]])}</div><p>{footer}"
            )
            input_rows.append(
                (page_id, f"https://{host}/{section}/{rng.random()}", html)
            )
            expected.append((page_id, "\n".join(article)))
    assert run_text_extraction(spark, input_rows) == sort_rows(expected)


def test_preserves_text_of_duplicates_shared_paragraphs_and_edge_cases(spark):
    long_article = [generate_text(Random(seed), 30) for seed in range(3000)]
    cases = [
        *(
            (n, f"http://c.example/a?ref={n}", "<p>One.<p>Two.", "One.\nTwo.")
            for n in range(7)
        ),
        *(
            (n, f"//x.example/{n}", f"<article><p>{n}<p>End", f"{n}\nEnd")
            for n in range(10, 15)
        ),
        *[(20, "http://x.example/twice", "<p>Twice.", "Twice.")] * 2,
        (
            21,
            "http://x.example/long",
            to_html_paragraphs(long_article),
            "\n".join(long_article),
        ),
        (22, "http://x.example/null", None, ""),
        (23, "http://[junk", "", ""),
        (None, None, "Bare text", "Bare text"),
    ]
    assert run_text_extraction(spark, cases) == sort_rows(
        (case[0], case[3]) for case in cases
    )


def test_removes_unmarked_boilerplate_from_consecutive_duplicates(spark):
    rng, input_rows, expected = Random(2), [], []
    header = generate_text(rng, 60)
    footer = generate_text(rng, 60)
    for slug, num_copies in [("a", 7), ("b", 1), ("c", 7), ("d", 40), ("e", 1)]:
        article = [generate_text(rng, 20) for _ in range(3)]
        html = f"<div class=x><p>{header}</div><div class=z>{to_html_paragraphs(article)}</div><p>{footer}"
        for i in range(num_copies):
            expected.append((len(input_rows), "\n".join(article)))
            input_rows.append(
                (len(input_rows), f"https://a.example/{slug}?ref={i}", html)
            )
    # A duplicate on another host is not compared with these pages, so it keeps its boilerplate.
    input_rows.append((99, "https://b.example/e", html))
    expected.append((99, "\n".join([header, *article, footer])))
    assert run_text_extraction(spark, input_rows) == sort_rows(expected)
