"""Extract the main text of web pages by diffing each against its nearest pages on the same host.

Pages that are adjacent when sorted by URL path usually share a template. Each page's lines are
aligned with two such reference pages, and lines shared with both are removed. Outside the article,
lines are aligned by template slot as well as by text, since ads and menus vary between pages.
Markup heuristics cover what diffing cannot: boilerplate on a host's only page, and article
paragraphs that also happen to appear in other articles.

Duplicates within a host are treated as one page, at their first path, and share its reference
pages. Only URLs and line hashes are sorted and joined, using range partitioning so that even the
largest host is split.
"""

import zlib
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    col,
    collect_list,
    count,
    explode,
    lit,
    lower,
    regexp_extract,
    sort_array,
    split,
    struct,
    xxhash64,
    zip_with,
)

from slotcast.llm.alignment import find_lcs_indices
from slotcast.llm.batches import map_rows
from slotcast.llm.corpus import materialize, sanitize_text
from slotcast.llm.html_lines import HEADINGS, Element, Line, parse_lines
from slotcast.operators.joins import salted_join
from slotcast.operators.ordering import with_row_number
from slotcast.scratch import checkpoint_rows

NUM_REFERENCE_PAGES = 2
PROSE_TAGS = HEADINGS | set(
    "blockquote caption dd dt figcaption li p pre td th".split()
)

_URL_PATTERN = r"^\s*(?:[a-zA-Z][\w+.-]*:)?(?://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)(?::\d*)?([^#]*)"
_HASH_DTYPE = np.dtype("<u4")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and the extracted article ``text`` for each row of ``pages``.

    The text has one line per block, in document order. ``n_lines`` is the page's line count, and
    ``n_shared`` is the number removed as shared with its reference pages. Null HTML yields empty
    text. A page with no host, or whose host has only duplicates of it, is extracted using markup
    alone. IDs and URLs may be duplicated or null. Other columns are ignored.
    """
    keyed = pages.select(
        xxhash64("page_id", sanitize_text("url"), sanitize_text("html")).alias("page"),
        "page_id",
        col("url").cast("string"),
        sanitize_text("html").alias("html"),
    )

    def build_outlines(rows: Iterator[tuple]) -> Iterator[tuple]:
        for page_key, host, path, html in rows:
            lines = parse_lines(html)
            content = "\n".join(
                line.text for line in lines if not line.element.furniture
            )
            yield page_key, host, path, xxhash.xxh64_digest(content.encode()), outline(
                lines
            )

    def compress_pages(rows: Iterator[tuple]) -> Iterator[tuple]:
        # Compress pages for their one shuffle, the reference join. Spark's codec saves little on prose.
        for *fields, html in rows:
            yield *fields, zlib.compress(html.encode(), level=3)

    def diff_pages(rows: Iterator[tuple]) -> Iterator[tuple]:
        for page_id, url, compressed_html, ref_outlines in rows:
            lines = parse_lines(zlib.decompress(compressed_html).decode())
            main_lines, n_shared = extract_main_lines(lines, ref_outlines or [])
            yield page_id, url, "\n".join(main_lines), len(lines), n_shared

    host, path = (regexp_extract("url", _URL_PATTERN, group) for group in (1, 2))
    with_host = keyed.select("page", lower(host), path, "html").filter(host != "")
    schema = "page bigint, host string, path string, content binary, outline binary"
    outlines = materialize(
        map_rows(with_host, build_outlines, schema).dropDuplicates(["page"])
    )
    compressed = map_rows(
        keyed, compress_pages, "page bigint, page_id bigint, url string, html binary"
    )
    joined = compressed.join(
        materialize(_find_reference_outlines(outlines)), "page", "left"
    )
    schema = "page_id bigint, url string, text string, n_lines bigint, n_shared bigint"
    return map_rows(joined.drop("page"), diff_pages, schema)


def outline(lines: Sequence[Line]) -> bytes:
    """Serialize each line's text hash and slot, which is all that diffing against a page needs."""
    return np.array(
        [(_hash_text(line.text), line.element.slot) for line in lines], _HASH_DTYPE
    ).tobytes()


def extract_main_lines(
    lines: Sequence[Line], ref_outlines: Sequence[bytes]
) -> tuple[list[str], int]:
    """Return the article's lines and the number of lines shared with the reference outlines."""
    text_hashes, slots = _unpack_outline(outline(lines))
    references = [_unpack_outline(ref_outline) for ref_outline in ref_outlines]
    shared = _find_shared_indices(
        text_hashes, [ref_hashes for ref_hashes, _ in references]
    )
    candidates = {idx for idx, line in enumerate(lines) if not line.element.furniture}

    semantic_body = _find_semantic_body(lines, candidates)
    body = semantic_body or _find_densest_body(lines, candidates - shared)
    shared -= {idx for idx in semantic_body if _is_prose(lines[idx].element)}
    titles = sorted(
        idx for idx in candidates - shared if lines[idx].element.tag == "h1"
    )
    if body.isdisjoint(titles):
        body = body | set(titles[:1])

    masked_slots = [-1 if idx in body else slot for idx, slot in enumerate(slots)]
    shared |= _find_shared_indices(
        masked_slots, [ref_slots for _, ref_slots in references]
    )

    main_lines = [
        lines[idx] for idx in sorted((body if semantic_body else candidates) - shared)
    ]
    return [line.text for line in main_lines if not _is_menu_entry(line)], len(shared)


def _find_reference_outlines(outlines: DataFrame) -> DataFrame:
    """Return the outlines of each page's nearest reference pages as ``partners``.

    Reference pages are never duplicates of the page or of each other.
    """
    dedup_keys = ["host", "content"]
    distinct = (
        outlines.groupBy(dedup_keys)
        .agg(F.min(struct("path", "page")).alias("first"), count("*").alias("count"))
        .select(*dedup_keys, "count", "first.*")
    )
    ordered = checkpoint_rows(
        with_row_number(distinct, ["path", "page"], ["host"], always_ranged=True)
    )
    # Consider the full window in both directions, since the best references may all be on one side.
    offsets = [
        offset
        for offset in range(-NUM_REFERENCE_PAGES, NUM_REFERENCE_PAGES + 1)
        if offset
    ]
    candidates = ordered.withColumn("step", explode(lit(offsets))).select(
        "host",
        (col("position") + col("step")).alias("position"),
        struct("page", "path", "step").alias("other"),
    )
    sort_key = struct(
        -_common_path_depth(col("path"), col("other.path")),
        F.abs("other.step"),
        "other.step",
        "other.page",
    )
    nearest = F.slice(sort_array(collect_list(sort_key)), 1, NUM_REFERENCE_PAGES)[
        "page"
    ]
    references = materialize(
        ordered.join(candidates, ["host", "position"])
        .groupBy(*dedup_keys, "position", "count")
        .agg(nearest.alias("nearest"))
        .select(*dedup_keys, "count", explode("nearest").alias("partner"))
        .join(outlines.select(col("page").alias("partner"), "outline"), "partner")
        .groupBy(*dedup_keys, "count")
        .agg(collect_list("outline").alias("partners"))
    )
    pages = outlines.select("page", *dedup_keys)
    return salted_join(pages, references, dedup_keys).select("page", "partners")


def _common_path_depth(path: Column, other_path: Column) -> Column:
    matches = zip_with(
        split(path, "/"), split(other_path, "/"), lambda a, b: a.eqNullSafe(b)
    )
    return array_position(array_append(matches, False), False)


def _find_shared_indices(hashes: list[int], references: list[list[int]]) -> set[int]:
    return set.intersection(
        *[find_lcs_indices(hashes, ref) for ref in references] or [set()]
    )


def _find_semantic_body(lines: Sequence[Line], indices: set[int]) -> set[int]:
    """Filter line indices to the body identified by semantic markup.

    Prefer an article with an ``h1``, then the longest article, then the main element.
    """
    lengths: Counter[Element] = Counter()
    titled_articles = set()
    for text, element, _ in (lines[idx] for idx in sorted(indices)):
        if element.article:
            lengths[element.article] += len(text)
            if element.tag == "h1":
                titled_articles.add(element.article)
    if not lengths:
        return {idx for idx in indices if lines[idx].element.in_main}
    article = max(
        lengths,
        key=lambda candidate: (candidate in titled_articles, lengths[candidate]),
    )
    return {idx for idx in indices if lines[idx].element.article is article}


def _find_densest_body(lines: Sequence[Line], indices: set[int]) -> set[int]:
    """Filter line indices to the container with the most direct text and others with its slot."""
    lengths: Counter[Element] = Counter()
    for text, element, only_links in (lines[idx] for idx in sorted(indices)):
        if not only_links:
            lengths[
                element.parent.block if element.tag in PROSE_TAGS else element
            ] += len(text)
    if not lengths:
        return set()
    densest = max(lengths, key=lengths.get)
    # If each paragraph is its own generic block, use the parent as the container.
    if densest.parent and sum(line.element is densest for line in lines) == 1:
        densest = densest.parent.block
    cache: dict[Element | None, bool] = {None: False}

    def is_in_container(element: Element) -> bool:
        uncached = []
        while element not in cache and element.slot != densest.slot:
            uncached.append(element)
            element = element.parent
        cache.update(dict.fromkeys(uncached, cache.get(element, True)))
        return cache.get(element, True)

    return {idx for idx in indices if is_in_container(lines[idx].element)}


def _is_prose(element: Element) -> bool:
    return element.tag in PROSE_TAGS and element.article is not None


def _is_menu_entry(line: Line) -> bool:
    tag = line.element.tag
    return (
        line.only_links
        and tag not in HEADINGS
        and not (tag == "p" and line.element.article)
    )


def _unpack_outline(packed: bytes) -> list[list[int]]:
    return np.frombuffer(packed, _HASH_DTYPE).reshape(-1, 2).T.tolist()


def _hash_text(text: str) -> int:
    return xxhash.xxh32_intdigest(text.encode())
