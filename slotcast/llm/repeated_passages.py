"""Exact substring deduplication of a corpus, using run-length indexes over candidate repeats.

A *window* is a substring of ``min_length`` bytes. An index over the whole corpus would not fit in
a single task, so windows are first partitioned by content:

1. A window's *anchor* is its minimizer: the minimum hash of its fixed-width substrings. Identical
   windows have the same anchor, and adjacent windows usually do too.
2. A window with a unique anchor has no duplicates. The rest are combined into passages of
   consecutive windows and assigned to a *group* that depends only on the anchor.
3. Groups are packed into blocks. Each block gets a run-length index, whose matching statistics
   distinguish the first occurrence of each window from its duplicates.

A range of windows is represented by two *edges*: its inclusive start and exclusive stop positions.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    expr,
    get,
    length,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from slotcast.llm.batches import (
    clustered,
    concat_with_offsets,
    find_group_boundaries,
    slice_by_size,
    align_batches_to_groups,
)
from slotcast.llm.corpus import let, lookup_side, materialize, text_key, sanitize_text
from slotcast.llm.run_length_index import RunLengthIndex, read_uint64_words
from slotcast.operators.joins import salted_join

# Anchor widths as fractions of the window length. The wider ones split oversized groups.
ANCHOR_WIDTH_RATIOS = (0.48, 0.72, 0.9, 1.0)
MIN_ANCHOR_BYTES = 8
BLOCK_BYTES = 128 * 1024

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_DOCUMENT_KEYS = ["rank", "text_key"]
_POSITION_KEYS = [*_DOCUMENT_KEYS, "start"]
_DOCUMENT_SCHEMA = "rank bigint, text_key bigint"


@dataclass(frozen=True)
class RepeatParams:
    """The minimum repeat length, plus partitioning settings that never affect the result."""

    min_length: int = 100
    tile_windows: int = 4096
    # Anchors up to this frequency are grouped under a tile that contains them, so a duplicate of
    # that tile is shuffled as one passage. More frequent anchors each get their own group.
    max_tile_sharers: int = 64
    max_group_bytes: int = 512 * 1024

    @property
    def anchor_widths(self) -> list[int]:
        """Anchor widths in bytes, in ascending order up to the full window length."""
        widths = {
            max(MIN_ANCHOR_BYTES, round(ratio * self.min_length))
            for ratio in ANCHOR_WIDTH_RATIOS
        }
        return sorted(widths)


def remove_repeated_passages(
    docs: DataFrame, params: RepeatParams = RepeatParams()
) -> DataFrame:
    """Remove every window that also occurs under a smaller id or earlier in the same text.

    Returns one row for each row of ``docs``: ``doc_id``, ``n_bytes``, the ``removed`` byte spans,
    each with a ``start`` and an exclusive ``stop``, and the ``kept`` bytes, which may be cut
    mid-character. Windows never cross documents and are compared on the original input.

    Null text is treated as empty, and null ids sort last. Rows with the same id and text count as
    one document and get the same result; different texts with the same id are ordered by hash.
    Other columns are ignored.
    """
    if params.min_length < MIN_ANCHOR_BYTES:
        raise ValueError(f"Repeats must be at least {MIN_ANCHOR_BYTES} bytes long.")
    texts = docs.select(
        "doc_id",
        coalesce(col("doc_id").cast("bigint"), lit(2**63 - 1)).alias("rank"),
        text_key(),
        sanitize_text().cast("binary").alias("bytes"),
    )
    tiles = _split_into_tiles(texts, params)
    candidates = _find_candidate_ranges(tiles, params)
    passages = _split_oversized_groups(
        _extract_passages(tiles, candidates, params.min_length), params
    )
    duplicate_spans = materialize(
        _find_duplicate_spans(candidates, passages, params.min_length)
    )

    spans = coalesce("removed", array())
    return texts.join(duplicate_spans, _DOCUMENT_KEYS, "left").select(
        "doc_id",
        length("bytes").cast("bigint").alias("n_bytes"),
        spans.alias("removed"),
        _remove_spans(col("bytes"), spans).alias("kept"),
    )


def _split_into_tiles(texts: DataFrame, params: RepeatParams) -> DataFrame:
    """Split texts into tiles: bounded chunks that overlap so each window is in exactly one."""
    last_start = length("bytes") - params.min_length
    starts = when(
        last_start >= 0, sequence(lit(0), last_start, lit(params.tile_windows))
    )
    tile = substring(
        "bytes", col("start") + 1, params.tile_windows + params.min_length - 1
    )
    return texts.withColumn("start", explode(starts)).select(
        *_POSITION_KEYS, tile.alias("bytes")
    )


def _find_candidate_ranges(tiles: DataFrame, params: RepeatParams) -> DataFrame:
    """Find each tile's ``ranges`` of potentially duplicated windows, each with its ``group``."""
    anchor_width = params.anchor_widths[0]
    segments = _segment_by_anchor(tiles, params.min_length, anchor_width)
    repeated_anchors = materialize(
        segments.withColumn("tile", expr(f"start DIV {params.tile_windows}"))
        .groupBy("group")
        .agg(
            count("*").alias("count"),
            F.min(xxhash64(*_DOCUMENT_KEYS, "tile")).alias("home"),
            F.max("recurs").alias("recurs"),
        )
        .filter("count > 1 OR recurs")
        .drop("recurs")
    )
    is_rare = col("count") <= params.max_tile_sharers
    group = when(is_rare, col("home")).otherwise(col("group"))
    ranges = sort_array(collect_set("range"))

    def can_merge(left: Column, right: Column) -> Column:
        return (left["stop"] == right["start"]) & (left["group"] == right["group"])

    return materialize(
        salted_join(segments.drop("recurs"), repeated_anchors, ["group"])
        .select(
            *_DOCUMENT_KEYS,
            (col("start") - col("start") % params.tile_windows).alias("start"),
            struct("start", "stop", group.alias("group")).alias("range"),
        )
        .groupBy(_POSITION_KEYS)
        .agg(ranges.alias("ranges"))
        .withColumn("ranges", _merge_ranges(col("ranges"), can_merge))
    )


def _segment_by_anchor(
    tiles: DataFrame, window_length: int, anchor_width: int
) -> DataFrame:
    """Split tiles into ranges of windows that share an anchor, which becomes their ``group``.

    All windows in a range are distinct unless the anchor ``recurs`` within it.
    """

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(batches):
            text, offsets = concat_with_offsets(block["bytes"].to_pylist())
            rows, starts, stops, anchors, recurs = _find_anchor_ranges(
                text, offsets, window_length, anchor_width
            )
            columns = _to_document_positions(
                block, offsets, rows, start=starts, stop=stops
            )
            yield pa.record_batch(columns | {"group": anchors, "recurs": recurs})

    schema = f"{_DOCUMENT_SCHEMA}, start int, stop int, group bigint, recurs boolean"
    return tiles.mapInArrow(segment_batches, schema)


def _resegment_passages(
    passages: DataFrame, window_length: int, anchor_width: int
) -> DataFrame:
    """Split passages wherever a wider anchor changes, using it as each segment's ``group``.

    Passages in a group are highly redundant, so each block emits only the first copy of a segment.
    """

    def resegment_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in map(_sort_by_position, _iter_blocks(batches)):
            text, offsets = concat_with_offsets(block["bytes"].to_pylist())
            rows, starts, stops, anchors, _ = _find_anchor_ranges(
                text, offsets, window_length, anchor_width
            )
            first_seen: dict[bytes, int] = {}
            for index, (start, stop) in enumerate(zip(starts.tolist(), stops.tolist())):
                first_seen.setdefault(text[start : stop + window_length - 1], index)
            unique_indices = list(first_seen.values())
            columns = _to_document_positions(
                block, offsets, rows[unique_indices], start=starts[unique_indices]
            )
            yield pa.record_batch(
                columns | {"group": anchors[unique_indices], "bytes": list(first_seen)}
            )

    return passages.mapInArrow(
        resegment_batches, f"{_DOCUMENT_SCHEMA}, start int, group bigint, bytes binary"
    )


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch[row_slice] for row_slice in slice_by_size(batch["bytes"], BLOCK_BYTES)
        )


def _sort_by_position(block: pa.RecordBatch) -> pa.RecordBatch:
    return block.sort_by([(name, "ascending") for name in _POSITION_KEYS])


def _to_document_positions(
    block: pa.RecordBatch,
    offsets: np.ndarray,
    rows: np.ndarray,
    **positions: np.ndarray,
) -> dict[str, pa.Array | np.ndarray]:
    """Convert block positions to document positions; ``rows`` gives the passage of each."""
    passage_keys = block.select(_POSITION_KEYS).take(rows)
    shift = passage_keys["start"].to_numpy() - offsets[rows]
    doc_positions = {
        name: (values + shift).astype(np.int32) for name, values in positions.items()
    }
    return {name: passage_keys[name] for name in _DOCUMENT_KEYS} | doc_positions


def _find_anchor_ranges(
    text: bytes, offsets: np.ndarray, window_length: int, anchor_width: int
) -> tuple[np.ndarray, ...]:
    """Return the passage row, start, stop, anchor and recurrence flag of each same-anchor range."""
    words = read_uint64_words(text, "<") * _HASH_MULTIPLIER
    words ^= words >> 29
    hashes = np.zeros(len(text) - anchor_width + 1, np.uint64)
    for offset in [*range(0, anchor_width - 8, 8), anchor_width - 8]:
        hashes += words[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER

    hashes_per_window = window_length - anchor_width + 1
    anchors, covered = hashes, 1
    while covered < hashes_per_window:
        step = min(covered, hashes_per_window - covered)
        anchors = np.minimum(anchors[:-step], anchors[step:])
        covered = covered + step

    window_stops = offsets[1:] - window_length + 1
    is_edge = np.r_[True, anchors[1:] != anchors[:-1], True]
    is_edge[offsets[:-1]] = is_edge[window_stops] = True
    edges = np.flatnonzero(is_edge)
    rows = offsets.searchsorted(edges[:-1], "right") - 1
    in_bounds = edges[:-1] < window_stops[rows]
    rows = rows[in_bounds]
    starts = edges[:-1][in_bounds]
    stops = edges[1:][in_bounds]
    range_anchors = anchors[starts]

    # A range can contain duplicate windows only if its anchor occurs more than once in its hashes.
    hash_counts = stops - starts + hashes_per_window - 1
    hash_offsets = np.cumsum(hash_counts) - hash_counts
    range_hashes = hashes[
        np.arange(hash_counts.sum()) + np.repeat(starts - hash_offsets, hash_counts)
    ]
    recurs = (
        np.add.reduceat(
            range_hashes == np.repeat(range_anchors, hash_counts),
            hash_offsets,
            dtype=np.int32,
        )
        > 1
    )
    return rows, starts, stops, range_anchors.view(np.int64), recurs


def _extract_passages(
    tiles: DataFrame, candidates: DataFrame, window_length: int
) -> DataFrame:
    start = col("range.start")
    stop = col("range.stop")
    passage = substring(
        "bytes", start - col("start") + 1, stop - start + window_length - 1
    )
    return (
        tiles.join(candidates, _POSITION_KEYS)
        .withColumn("range", explode("ranges"))
        .select(*_DOCUMENT_KEYS, "range.start", "range.group", passage.alias("bytes"))
    )


def _split_oversized_groups(passages: DataFrame, params: RepeatParams) -> DataFrame:
    """Deduplicate passages, then split groups that are still too large using wider anchors.

    The widest anchor spans a full window, so its group contains only copies of that window.
    """
    completed_dfs = []
    passages = _deduplicate_passages(passages)
    for anchor_width in params.anchor_widths[1:]:
        group_sizes = passages.groupBy("group").agg(
            F.sum(length("bytes")).alias("size")
        )
        oversized_groups = lookup_side(
            group_sizes.filter(col("size") > params.max_group_bytes)
        )
        if oversized_groups.isEmpty():
            break
        completed_dfs.append(passages.join(oversized_groups, "group", "left_anti"))
        passages_to_split = passages.join(oversized_groups, "group", "left_semi")
        passages = _deduplicate_passages(
            _resegment_passages(passages_to_split, params.min_length, anchor_width)
        )
    return reduce(DataFrame.unionByName, completed_dfs, passages)


def _deduplicate_passages(passages: DataFrame) -> DataFrame:
    deduped_df = passages.groupBy("group", "bytes").agg(
        F.min(struct(*_POSITION_KEYS)).alias("first")
    )
    return materialize(deduped_df.select("first.*", "group", "bytes"))


def _find_duplicate_spans(
    candidates: DataFrame, passages: DataFrame, window_length: int
) -> DataFrame:
    """Subtract first occurrences from the candidate ranges; edges present in both cancel out."""

    def index_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_to_groups(batches, "group"):
            for block in slice_by_size(
                batch["bytes"], BLOCK_BYTES, find_group_boundaries(batch, "group")
            ):
                yield _find_first_occurrences(batch[block], window_length)

    first_occurrence_edges = clustered(passages, "group").mapInArrow(
        index_blocks, f"{_DOCUMENT_SCHEMA}, edge int"
    )
    candidate_edges = candidates.select(
        *_DOCUMENT_KEYS, explode(concat("ranges.start", "ranges.stop")).alias("edge")
    )
    edges = col("edges")
    byte_ranges = transform(
        sequence(lit(0), size(edges) - 2, lit(2)),
        lambda i: struct(
            edges[i].alias("start"), (edges[i + 1] + window_length - 1).alias("stop")
        ),
    )
    spans = _merge_ranges(
        byte_ranges, lambda left, right: right["start"] <= left["stop"]
    )
    return (
        candidate_edges.unionByName(first_occurrence_edges)
        .repartition(*_DOCUMENT_KEYS)
        .groupBy(*_DOCUMENT_KEYS, "edge")
        .count()
        .filter("count % 2 = 1")
        .groupBy(_DOCUMENT_KEYS)
        .agg(sort_array(collect_list("edge")).alias("edges"))
        .select(*_DOCUMENT_KEYS, spans.alias("removed"))
    )


def _find_first_occurrences(
    block: pa.RecordBatch, window_length: int
) -> pa.RecordBatch:
    """Return the edges of the window ranges that are first occurrences within a block."""
    block = _sort_by_position(block)
    text, offsets = concat_with_offsets(block["bytes"].to_pylist())
    match_positions, match_lengths = RunLengthIndex.build(text).matching_statistics(
        window_length
    )

    # Full-length matches link identical windows into chains. Find each root by pointer jumping.
    positions = np.arange(len(text))
    pending = np.flatnonzero(match_lengths >= window_length)
    roots = positions.copy()
    roots[pending] = match_positions[pending]
    while len(pending):
        roots[pending] = ancestors = roots[roots[pending]]
        pending = pending[roots[ancestors] != ancestors]

    window_starts = np.flatnonzero(
        positions + window_length <= np.repeat(offsets[1:], np.diff(offsets))
    )
    first_positions = np.full(len(text), len(text))
    np.minimum.at(first_positions, roots[window_starts], window_starts)
    is_first = first_positions[roots] == positions

    edges = np.flatnonzero(np.diff(is_first, prepend=False))
    rows = offsets.searchsorted(edges, "right") - 1
    return pa.record_batch(_to_document_positions(block, offsets, rows, edge=edges))


def _merge_ranges(
    ranges: Column, can_merge: Callable[[Column, Column], Column]
) -> Column:
    """Merge consecutive ranges of a sorted array wherever ``can_merge`` is true."""

    def merge(arr: Column) -> Column:
        def is_boundary(index: Column) -> Column:
            return ~coalesce(
                can_merge(get(arr, index - 1), get(arr, index)), lit(False)
            )

        return zip_with(
            F.filter(arr, lambda _, i: is_boundary(i)),
            F.filter(arr, lambda _, i: is_boundary(i + 1)),
            lambda first, last: first.withField("stop", last["stop"]),
        )

    return let(ranges, merge)


def _remove_spans(data: Column, spans: Column) -> Column:
    """Remove the sorted byte ``spans`` from ``data`` and concatenate the remaining bytes."""
    gaps = zip_with(
        array_prepend(spans["stop"], 0),
        array_append(spans["start"], length(data)),
        lambda start, stop: substring(data, start + 1, stop - start).cast("string"),
    )
    return array_join(gaps, "").cast("binary")
