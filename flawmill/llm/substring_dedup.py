"""Remove passages that also occur in a document with a smaller id, using suffix trees.

1. **Prune.** Most suffixes become leaves well before the minimum match length and are not worth shuffling.
   Each window selects an *anchor*: the shorter n-gram within it that has the minimum hash. Identical windows select
   identical anchors, so keeping only the segments around anchors shared by two documents loses no matches.
2. **Build.** The suffixes of those segments are partitioned by prefix into groups that fit in memory. Each
   group's subtrees are built from the actual words, so hash collisions cannot cause false matches.
3. **Remove.** Under an internal node at the match depth, the leaves of all documents but the first are duplicates.
   Overlapping duplicates are merged into maximal spans and removed from the text.

Before both shuffles, the same resolution logic runs map-side within each slice. This limits skew: a passage shared
by a third of the corpus reaches its group once per slice. Groups that are still too large are reduced batch by batch.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, crc32, inline, octet_length, struct, when

from flawmill.functions.columns import coalesce_array
from flawmill.llm.arrays import (
    list_array,
    merge_overlapping_spans,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    mark_run_starts,
    hash_windows,
)
from flawmill.llm.parcels import map_record_groups
from flawmill.llm.suffix_trees import PrefixPartitioner, group_suffixes_at_depth
from flawmill.llm.tasks import (
    Batches,
    select_documents,
    apply_text_udf,
    map_slices,
    slice_batches,
    text_column,
)
from flawmill.llm.words import WHITESPACE, SPANS_TYPE, EncodedWords
from flawmill.operators.frames import (
    checkpoint_and_free,
    materialise_with_stats,
    get_shuffle_partitions,
)

# A location in a document, keyed by anchor hash or suffix words. ``settled`` marks it as resolved: a confirmed match.
_LOCATION_KEYS = ["doc_id", "checksum", "position"]
_RECORD_SCHEMA = pa.schema(
    dict.fromkeys(("group", *_LOCATION_KEYS, "settled", "anchor"), pa.int64())
    | {"words": pa.string()}
)
_LOCATIONS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "checksum": pa.int64(), "positions": pa.list_(pa.int32())}
)
_SEGMENTS_SCHEMA = pa.schema(
    dict.fromkeys(
        ("doc_id", "checksum", "first", "n_suffixes", "least_window"), pa.int64()
    )
    | {"text": pa.string()}
)
_DEDUP_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "spans": SPANS_TYPE,
        "text": pa.string(),
    }
)
# Number of hash bits used to compare anchors; a collision only adds an unnecessary candidate segment.
_ANCHOR_BITS = 40
# An anchor uses a quarter of the memory of a suffix, and prose has about one anchor per twenty bytes.
_TEXT_BYTES_PER_SUFFIX_OF_ANCHORS = 80

# Two boolean masks: records that are now resolved, and records still to be compared with other batches.
_Decision = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SubstringDedupConfig:
    """``min_words`` is the minimum match length. The other settings bound memory and do not affect results."""

    min_words: int = 13
    group_suffixes: int = 1 << 17
    fan_out: int = 1 << 11

    @property
    def anchor_words(self) -> int:
        """Anchor length in words. Longer anchors match by chance less often; shorter ones cover more windows each."""
        return math.ceil(0.6 * self.min_words)


DEFAULT_DEDUP_CONFIG = SubstringDedupConfig()


def deduplicate_passages(
    docs_df: DataFrame, passages: SubstringDedupConfig = DEFAULT_DEDUP_CONFIG
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans`` and the remaining ``text`` per document.

    A word is removed if it is in a window of ``min_words`` words that also occurs in a document with a smaller id.
    Windows are matched on the original input, and words are compared exactly. Whitespace after a removed span is
    also removed (or before it, at the end of the text); all other whitespace is preserved. Null text is treated as
    empty. Rows with the same id are not deduplicated against each other, so duplicate rows give duplicate results.
    Rows with a null id are excluded from matching: they neither lose words nor cause removals from other rows.
    Other columns are ignored, and empty input gives empty output.
    """
    return _with_dedup_results(select_documents(docs_df), passages).select(
        "row.doc_id", "cut.*"
    )


def drop_repeated_passages(
    docs_df: DataFrame, passages: SubstringDedupConfig = DEFAULT_DEDUP_CONFIG
) -> DataFrame:
    """Remove duplicate passages from ``text``, preserving other columns. Drop rows that lose all their words."""
    is_unchanged = col("cut.n_removed") == 0
    row = when(is_unchanged, col("row")).otherwise(
        col("row").withField("text", col("cut.text"))
    )
    # Use a generator instead of a filter, which Spark would push down, evaluating the UDF twice per row.
    retained_rows = when(
        is_unchanged | (col("cut.n_removed") < col("cut.n_words")), array(row)
    )
    return _with_dedup_results(docs_df, passages).select(inline(retained_rows))


def _with_dedup_results(
    docs_df: DataFrame, passages: SubstringDedupConfig
) -> DataFrame:
    join_keys = col("doc_id").cast("bigint").alias("doc_id"), _checksum().alias(
        "checksum"
    )
    duplicates_df = _find_repeated_windows(
        select_documents(docs_df).dropna(subset="doc_id"), passages
    )
    joined_df = docs_df.select(struct("*").alias("row"), *join_keys).join(
        duplicates_df.hint("merge"), ["doc_id", "checksum"], "left"
    )
    dedup_result = apply_text_udf(
        partial(_remove_windows, passages.min_words),
        _DEDUP_RESULT_TYPE,
        coalesce_array(col("positions")),
    )
    return joined_df.withColumn("text", col("row.text")).select(
        "row", dedup_result.alias("cut")
    )


def _find_repeated_windows(
    texts: DataFrame, passages: SubstringDedupConfig
) -> DataFrame:
    """Return the start ``positions`` of windows also found in an earlier document, per ``doc_id`` and ``checksum``."""
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_groups = _compute_group_count(
        texts, n_bytes / _TEXT_BYTES_PER_SUFFIX_OF_ANCHORS, passages
    )
    # A retried task must see the same slices, because they determine where each record is shuffled.
    sorted_df = texts.sortWithinPartitions("doc_id", "text")
    anchors_df = _resolve_duplicate_locations(
        sorted_df,
        partial(_build_anchor_records, passages, n_groups),
        _resolve_anchors,
        n_groups,
        4,
        passages,
    )
    candidates_df = texts.join(
        anchors_df.drop("checksum").hint("merge"), "doc_id"
    ).withColumn("checksum", _checksum())
    # Copies of a passage usually share a minimum window hash. Co-locating them resolves all but one map-side.
    segments = map_slices(
        candidates_df, partial(_extract_candidate_segments, passages), _SEGMENTS_SCHEMA
    )
    segments = segments.hint("rebalance", "least_window").sortWithinPartitions(
        "least_window"
    )
    segments = materialise_with_stats(
        segments, checkpoint_and_free, n_suffixes=F.sum("n_suffixes")
    )

    n_suffixes = segments.totals["n_suffixes"] or 0
    n_groups = _compute_group_count(texts, n_suffixes, passages)
    partitioner = PrefixPartitioner.of(
        segments.rows, n_suffixes, passages.min_words, n_groups, passages.group_suffixes
    )
    build_records = partial(
        _build_suffix_records, texts.sparkSession.sparkContext.broadcast(partitioner)
    )
    decide = partial(_resolve_suffixes, passages.min_words)
    return checkpoint_and_free(
        _resolve_duplicate_locations(
            segments.rows, build_records, decide, n_groups, 1, passages
        )
    )


def _checksum() -> Column:
    """Return a checksum that distinguishes different texts with the same id."""
    return crc32(text_column().cast("binary"))


def _compute_group_count(
    df: DataFrame, n_suffixes: float, passages: SubstringDedupConfig
) -> int:
    return max(
        get_shuffle_partitions(df), math.ceil(n_suffixes / passages.group_suffixes)
    )


def _resolve_duplicate_locations(
    df: DataFrame,
    build_records: Callable[[pa.RecordBatch], pa.RecordBatch],
    decide: Callable[[pa.RecordBatch], _Decision],
    n_groups: int,
    records_per_suffix: int,
    passages: SubstringDedupConfig,
) -> DataFrame:
    """Return the locations resolved within their slice or their shuffle group, grouped by document."""
    return map_record_groups(
        df,
        [
            lambda batches: map(build_records, slice_batches(batches)),
            partial(_resolve_group, decide, n_groups),
            _group_locations_by_document,
        ],
        _RECORD_SCHEMA,
        _LOCATIONS_SCHEMA,
        n_groups=n_groups,
        batch_records=records_per_suffix * passages.group_suffixes * 3 // 2,
        fan_out=passages.fan_out,
    )


def _resolve_group(
    decide: Callable[[pa.RecordBatch], _Decision], n_groups: int, batches: Batches
) -> Batches:
    """Resolve a group batch by batch, deduplicating pending records before carrying them into the next batch."""
    pending = []
    for batch in batches:
        was_resolved = batch["settled"].to_numpy() > 0
        candidates = pa.concat_batches(
            [*map(_deduplicate_records, pending), batch.filter(~was_resolved)]
        )
        is_resolved, is_pending = decide(candidates)
        already_resolved = batch.select(_LOCATION_KEYS).filter(was_resolved)
        newly_resolved = candidates.select(_LOCATION_KEYS).filter(is_resolved)
        resolved = pa.concat_batches([already_resolved, newly_resolved])
        yield _build_resolved_records(
            {name: resolved[name].to_numpy() for name in _LOCATION_KEYS}, n_groups
        )
        pending = [candidates.filter(is_pending)]


def _group_locations_by_document(batches: Batches) -> Batches:
    """Group resolved locations by document, deduplicating as batches arrive to limit memory use."""
    locations = reduce(
        lambda acc, batch: _deduplicate_records(pa.concat_batches([acc, batch])),
        batches,
        _build_record_batch(0),
    )
    doc_ids, checksums, positions = (
        locations[name].to_numpy() for name in _LOCATION_KEYS
    )
    doc_starts = np.flatnonzero(mark_run_starts(doc_ids, checksums))
    position_lists = list_array(
        np.append(doc_starts, len(positions)), positions.astype(np.int32)
    )
    yield pa.record_batch(
        [doc_ids[doc_starts], checksums[doc_starts], position_lists],
        schema=_LOCATIONS_SCHEMA,
    )


def _deduplicate_records(records: pa.RecordBatch) -> pa.RecordBatch:
    """Return one record per location and anchor, sorted by those keys."""
    columns = [
        records[name].to_numpy() for name in ("anchor", *reversed(_LOCATION_KEYS))
    ]
    order = np.lexsort(columns)
    return records.take(order[mark_run_starts(*(column[order] for column in columns))])


def _build_record_batch(
    n_records: int, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    defaults = dict.fromkeys(_RECORD_SCHEMA.names, np.zeros(n_records, np.int64)) | {
        "words": pa.repeat("", n_records)
    }
    return pa.record_batch(defaults | columns, schema=_RECORD_SCHEMA)


def _build_shuffle_records(
    locations: dict[str, np.ndarray],
    decision: _Decision,
    n_groups: int,
    **keys: pa.Array,
) -> pa.RecordBatch:
    """Build records for the pending locations, with their ``keys``, followed by those for the resolved locations."""
    resolved, pending = (
        {name: column[mask] for name, column in locations.items()} for mask in decision
    )
    return pa.concat_batches(
        [
            _build_record_batch(len(pending["doc_id"]), **pending, **keys),
            _build_resolved_records(resolved, n_groups),
        ]
    )


def _build_resolved_records(
    locations: dict[str, np.ndarray], n_groups: int
) -> pa.RecordBatch:
    """Build resolved records, hash-partitioned into groups by ``doc_id``."""
    groups = (mix64(locations["doc_id"]) % np.uint64(n_groups)).view(np.int64)
    return _build_record_batch(
        len(groups), group=groups, settled=np.ones_like(groups), **locations
    )


def _build_anchor_records(
    passages: SubstringDedupConfig, n_groups: int, batch: pa.RecordBatch
) -> pa.RecordBatch:
    words = EncodedWords.of(batch["text"])
    windows = words.window_starts(passages.min_words)
    hashes = hash_windows(words.hashes(), passages.anchor_words)
    if not len(windows):
        return _build_record_batch(0)
    candidate_hashes = sliding_window_view(
        hashes, passages.min_words - passages.anchor_words + 1
    )
    anchor_starts = windows + candidate_hashes.argmin(axis=1)[windows]
    anchor_starts = anchor_starts[mark_run_starts(anchor_starts)]
    row_indices = words.owners[anchor_starts]
    hashes = mix64(hashes[anchor_starts])
    anchors = (hashes >> (64 - _ANCHOR_BITS)).view(np.int64)
    locations = {
        "doc_id": batch["doc_id"].to_numpy()[row_indices],
        "position": anchor_starts - words.offsets[row_indices],
    }
    is_resolved, is_pending = _find_shared_anchors(hashes, locations["doc_id"])
    groups = (hashes[is_pending] % np.uint64(n_groups)).view(np.int64)
    return _build_shuffle_records(
        locations,
        (is_resolved, is_pending),
        n_groups,
        group=groups,
        anchor=anchors[is_pending],
    )


def _resolve_anchors(records: pa.RecordBatch) -> _Decision:
    return _find_shared_anchors(
        records["anchor"].to_numpy(), records["doc_id"].to_numpy()
    )


def _find_shared_anchors(anchors: np.ndarray, doc_ids: np.ndarray) -> _Decision:
    """Resolve anchors found in multiple documents, keeping one record of each pending to match other batches."""
    order = np.argsort(anchors)
    starts = np.flatnonzero(mark_run_starts(anchors[order]))
    is_shared = np.minimum.reduceat(doc_ids[order], starts) < np.maximum.reduceat(
        doc_ids[order], starts
    )
    is_resolved = np.empty(len(order), bool)
    is_resolved[order] = np.repeat(is_shared, np.diff(starts, append=len(order)))
    is_pending = ~is_resolved
    is_pending[np.minimum.reduceat(order, starts)] = True
    return is_resolved, is_pending


def _extract_candidate_segments(
    passages: SubstringDedupConfig, batch: pa.RecordBatch
) -> list:
    """Merge the windows that contain a shared anchor into contiguous text segments."""
    words = EncodedWords.of(batch["text"])
    width = passages.min_words
    row_indices, positions = _flatten_positions(batch["positions"])
    low = np.maximum(positions - (width - passages.anchor_words), 0)
    high = np.minimum(positions, words.lengths[row_indices] - width)
    low, high = (
        (words.offsets[row_indices] + bound)[low <= high] for bound in (low, high)
    )
    # Extend each range of window starts by one so that adjacent ranges are merged too.
    starts, ends = merge_overlapping_spans(np.sort(low), np.sort(high) + 2)
    row_indices, n_suffixes = words.owners[starts], ends - 1 - starts
    keys = [batch[name].take(row_indices) for name in ("doc_id", "checksum")]
    window_hashes = hash_windows(words.hashes(), width)[
        concat_ranges(starts, n_suffixes)
    ].view(np.int64)
    min_hashes = np.minimum.reduceat(window_hashes, lengths_to_offsets(n_suffixes)[:-1])
    return [
        *keys,
        starts - words.offsets[row_indices],
        n_suffixes,
        min_hashes,
        words.joined(starts, n_suffixes + width - 1),
    ]


def _build_suffix_records(
    shared: Broadcast[PrefixPartitioner], batch: pa.RecordBatch
) -> pa.RecordBatch:
    partitioner = shared.value
    words = EncodedWords.of(batch["text"])
    starts = words.window_starts(partitioner.depth)
    row_indices = words.owners[starts]
    locations = {
        name: batch[name].to_numpy()[row_indices] for name in ("doc_id", "checksum")
    }
    locations["position"] = (
        starts + (batch["first"].to_numpy() - words.offsets[:-1])[row_indices]
    )
    is_duplicate = _mark_duplicate_suffixes(
        words.ids, starts, partitioner.depth, locations["doc_id"]
    )
    starts = starts[~is_duplicate]
    groups = partitioner.groups(words.hashes(), starts)
    suffix_texts = words.joined(starts, np.full_like(starts, partitioner.depth))
    return _build_shuffle_records(
        locations,
        (is_duplicate, ~is_duplicate),
        partitioner.n_groups,
        group=groups,
        words=suffix_texts,
    )


def _resolve_suffixes(depth: int, records: pa.RecordBatch) -> _Decision:
    words = EncodedWords.of(records["words"])
    is_duplicate = _mark_duplicate_suffixes(
        words.ids, words.offsets[:-1], depth, records["doc_id"].to_numpy()
    )
    return is_duplicate, ~is_duplicate


def _mark_duplicate_suffixes(
    symbols: np.ndarray, starts: np.ndarray, depth: int, doc_ids: np.ndarray
) -> np.ndarray:
    """Flag suffixes whose first ``depth`` symbols match a suffix from a document with a smaller id."""
    suffix_indices, is_node_start = group_suffixes_at_depth(symbols, starts, depth)
    min_doc_ids = np.minimum.reduceat(
        doc_ids[suffix_indices], np.flatnonzero(is_node_start)
    )
    is_duplicate = np.zeros(len(starts), bool)
    is_duplicate[suffix_indices] = (
        doc_ids[suffix_indices] > min_doc_ids[np.cumsum(is_node_start) - 1]
    )
    return is_duplicate


def _flatten_positions(positions: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    row_indices = np.repeat(
        np.arange(len(positions)), pc.list_value_length(positions).to_numpy()
    )
    return row_indices, positions.flatten().to_numpy()


def _remove_windows(
    width: int, texts: pa.StringArray, windows: pa.ListArray
) -> pa.StructArray:
    results = []
    for text, positions in zip(
        texts.cast(pa.binary()).to_pylist(), windows, strict=True
    ):
        starts = np.sort(positions.values.to_numpy())
        spans = list(
            zip(
                *(
                    bound.tolist()
                    for bound in merge_overlapping_spans(starts, starts + width)
                ),
                strict=True,
            )
        )
        n_removed = sum(end - start for start, end in spans)
        results.append(
            (
                len(text.split()),
                n_removed,
                spans,
                _remove_spans(text, spans) if spans else text,
            )
        )
    return pa.array(results, _DEDUP_RESULT_TYPE)


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    is_space = np.isin(np.frombuffer(b" " + text, np.uint8), list(WHITESPACE.encode()))
    word_starts = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
    boundaries = [0, *word_starts[np.ravel(spans)].tolist(), len(text)]
    remaining_text = b"".join(
        text[start:end]
        for start, end in zip(boundaries[::2], boundaries[1::2], strict=True)
    )
    return remaining_text.rstrip() if boundaries[-2] == len(text) else remaining_text
