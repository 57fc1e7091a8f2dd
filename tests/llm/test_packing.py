"""Test bin completion against brute-force search, and packed sequences against the reference tokenizer's IDs."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, chain

import numpy as np
import pytest

from flawmill.llm.bin_completion import (
    best_fit_decreasing,
    solve_bin_packing,
    compute_bin_lower_bound,
)
from flawmill.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from flawmill.llm.queries import (
    COUNTING_TOKENIZER,
    PACKING_TOKENIZER,
    packed_pieces,
    build_packing_plan,
)
from flawmill.llm.tokenizing import load_tokenizer, get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    generate_edge_case_texts,
    create_corpus_df,
    collect_row_counts,
)


def can_pack(sizes, capacities):
    return not sizes or any(
        can_pack(
            sizes[1:], [*capacities[:i], capacity - sizes[0], *capacities[i + 1 :]]
        )
        for i, capacity in enumerate(capacities)
        if capacity >= sizes[0] and capacity not in capacities[:i]
    )


def reference_token_chunks(rows, tokenizer_name, capacity):
    tokenizer = load_tokenizer(get_tokenizer_path(tokenizer_name))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, piece, start, len(ids[start : start + capacity]), ids[
                start : start + capacity
            ].tobytes()


def check_and_count_sequences(packed_df, capacity):
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(
        collect_row_counts(packed_df, "sequence_id", "offset", "length").elements()
    ):
        sequences[sequence_id].append((offset, length))
    for pieces in sequences.values():
        *offsets, total = accumulate((length for _, length in pieces), initial=0)
        assert offsets == [offset for offset, _ in pieces] and total <= capacity
    return len(sequences)


def test_bin_packing_is_optimal_where_best_fit_is_not():
    rng, n_improved = random.Random(1), 0
    for _ in range(1500):
        low, high = rng.choice([(1, 30), (6, 15), (4, 20)])
        sizes = sorted(
            (rng.randint(low, high) for _ in range(rng.randint(1, 12))), reverse=True
        )
        bins = solve_bin_packing(sizes, 30, 10**6)
        assert sorted(chain(*bins), reverse=True) == sizes and max(map(sum, bins)) <= 30
        assert compute_bin_lower_bound(sizes, 30) <= len(bins) and not can_pack(
            sizes, [30] * (len(bins) - 1)
        )
        n_improved += len(bins) < len(best_fit_decreasing(sizes, 30))
    assert n_improved > 20


@pytest.mark.parametrize("max_steps", [0, 7, 300, 5000])
def test_step_limited_search_packs_all_items_no_worse_than_best_fit(max_steps):
    rng = random.Random(2)
    sizes = [rng.randint(150, 480) for _ in range(300)]
    bins = solve_bin_packing(sizes, 1000, max_steps)
    assert Counter(chain(*bins)) == Counter(sizes) and max(map(sum, bins)) <= 1000
    assert len(bins) <= len(best_fit_decreasing(sizes, 1000))


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, COUNTING_TOKENIZER])
def test_sequences_from_multiple_pools_match_reference_token_ids(spark, name):
    rows = [*enumerate(generate_edge_case_texts(1500)), *EDGE_CASE_ROWS]
    expected = Counter(reference_token_chunks(rows, name, 32))
    packed_df = pack_pieces(
        tokenize_and_split(
            create_corpus_df(spark, rows), get_tokenizer_path(name), 32, 1
        ),
        32,
        pool_pieces=1000,
    )
    assert (
        collect_row_counts(packed_df, "doc_id", "piece", "start", "length", "token_ids")
        == expected
    )
    sequences = assemble_sequences(packed_df).collect()
    assert check_and_count_sequences(packed_df, 32) == len(sequences)
    parts = (
        np.split(np.frombuffer(row.token_ids, "<u4"), row.offsets[1:])
        for row in sequences
    )
    assert Counter(part.tobytes() for part in chain(*parts)) == Counter(
        piece[-1] for piece in expected.elements()
    )


def test_job_packs_sample_into_minimum_number_of_sequences(spark, sample):
    rows = [(row["doc_id"], row["text"]) for row in sample["documents"]]
    expected = [
        (*piece[:-1], zlib.crc32(piece[-1]))
        for piece in reference_token_chunks(rows, PACKING_TOKENIZER, 4096)
    ]
    packed_df = packed_pieces(spark, sample.folder)
    assert collect_row_counts(
        packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == Counter(expected)
    assert check_and_count_sequences(packed_df, 4096) == compute_bin_lower_bound(
        [piece[3] for piece in expected], 4096
    )


@pytest.mark.parametrize("doc_id", [7, None])
def test_duplicate_pieces_are_distributed_across_pools(spark, doc_id):
    rows = [(100 + n, 0, 1 + n % 32, "kept") for n in range(2000)] + [
        (doc_id, 0, 5, "kept")
    ] * 1000
    pieces_df = spark.createDataFrame(
        rows, "doc_id long, piece int, length long, count string"
    )
    packed_df = pack_pieces(pieces_df, 32, pool_pieces=300)
    assert collect_row_counts(packed_df, *pieces_df.columns) == Counter(rows)
    assert (
        check_and_count_sequences(packed_df, 32)
        < 1.05 * sum(row[2] for row in rows) / 32
    )
    assert (
        max(Counter(row.sequence_id % 10 for row in packed_df.collect()).values()) < 400
    )


def test_handles_empty_input_and_rejects_oversized_pieces(spark):
    assert build_packing_plan(create_corpus_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="length"):
        pack_pieces(
            spark.createDataFrame([(1, 0, 9)], "doc_id long, piece int, length long"), 8
        )
