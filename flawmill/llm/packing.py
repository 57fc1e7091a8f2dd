"""Pack tokenized documents densely into training sequences, splitting only documents that exceed the sequence length.

``tokenize_and_split`` produces pieces, ``pack_pieces`` assigns them to sequences and ``assemble_sequences``
concatenates their token ids. Pieces are hash-partitioned into pools of bounded size, each a representative sample
of the corpus, and each pool is packed by bin completion. Pooling adds at most one partially filled sequence per
pool, or about one in two thousand.
"""

from __future__ import annotations

import math
import re
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from flawmill.llm.arrays import from_bytes, lengths_to_offsets, concat_ranges
from flawmill.llm.bin_completion import solve_bin_packing
from flawmill.llm.tasks import select_documents, map_groups, map_slices
from flawmill.llm.tokenizing import ChunkCache, load_tokenizer, build_probe_text
from flawmill.llm.words import WHITESPACE
from flawmill.operators.frames import checkpoint_and_free, materialise_with_stats
from flawmill.operators.joins import broadcast_if_small

POOL_PIECES = 8192
STEPS_PER_PIECE = 30
# Maximum number of duplicates of a piece before they are salted across pools.
_MAX_REPEATS = 64
_SLICE_BYTES = 4 << 20
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PLAIN_WORD = re.compile(f"[{WHITESPACE}]*([{_LATIN_LETTERS}]+)")
_PIECES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "token_ids": pa.binary(),
    }
)


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize into one row per piece: ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``token_ids``.

    ``end_id`` is appended to each document. Only documents longer than ``capacity`` are split, into full-length
    pieces and a remainder. ``token_ids`` holds little-endian uint32 values. Null or empty text yields just ``end_id``.
    Duplicate rows and null ids are processed normally, other columns are ignored, and empty input yields empty output.
    """
    return map_slices(
        select_documents(docs),
        partial(_tokenize_and_split_batch, tokenizer_file, capacity, end_id),
        _PIECES_SCHEMA,
        _SLICE_BYTES,
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    pool_pieces: int = POOL_PIECES,
    steps_per_piece: int = STEPS_PER_PIECE,
) -> DataFrame:
    """Assign each piece (``doc_id``, ``piece``, ``length``) a ``sequence_id`` and an ``offset``, leaving no gaps.

    Existing columns with these two names are replaced; all others pass through. ``steps_per_piece`` limits the
    search for a better packing than best fit, but every piece is always assigned. Ties in length are broken by id,
    so the result is independent of the partitioning unless ids are null or heavily duplicated.
    Raises ValueError if a length is null or outside the range 1 to ``capacity``.
    """
    has_valid_length = col("length").between(1, capacity)
    materialised = materialise_with_stats(
        pieces.drop("sequence_id", "offset"),
        checkpoint_and_free,
        n_fitting=count_if(has_valid_length),
    )
    if materialised.totals["n_fitting"] != materialised.n_rows:
        raise ValueError(f"Every piece must have a length from 1 to {capacity}.")
    n_pools = max(1, math.ceil(materialised.n_rows / pool_pieces))
    pooled = _assign_pools(materialised.rows, n_pools)
    schema = to_arrow_schema(pooled.withColumn("offset", col("sequence_id")).schema)
    return map_groups(
        pooled,
        ["sequence_id"],
        partial(_pack_pool, capacity, n_pools, steps_per_piece),
        schema,
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``length``, piece ``offsets`` and concatenated ``token_ids``."""
    pieces = sort_array(collect_list(struct("offset", "token_ids")))
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), pieces.alias("pieces")
    )
    token_ids = aggregate("pieces.token_ids", lit(b""), lambda acc, x: concat(acc, x))
    return sequences.withColumns(
        {"offsets": col("pieces.offset"), "token_ids": token_ids}
    ).drop("pieces")


def _assign_pools(pieces: DataFrame, n_pools: int) -> DataFrame:
    """Append each piece's pool id as ``sequence_id``.

    Pieces with null ids or many duplicates would skew a single pool, so they are salted with their row id.
    ``pieces`` must be materialised so that row ids are stable across task retries.
    """
    row_id = monotonically_increasing_id()
    hash_key = xxhash64(coalesce("doc_id", row_id), "piece", "length")
    keyed_pieces = pieces.select(
        struct("*").alias("row"), hash_key.alias("lot"), row_id.alias("place")
    )
    hot_keys = materialise_with_stats(
        keyed_pieces.groupBy("lot").count().where(col("count") > _MAX_REPEATS),
        checkpoint_and_free,
    )
    salted_key = when(isnull("count"), col("lot")).otherwise(xxhash64("place"))
    flagged_pieces = keyed_pieces.join(broadcast_if_small(hot_keys), "lot", "left")
    return flagged_pieces.select(
        "row.*", pmod(salted_key, lit(n_pools)).alias("sequence_id")
    )


@lru_cache(1)
def _load_encoder(tokenizer_file: str) -> ChunkCache:
    tokenizer = load_tokenizer(tokenizer_file)
    tokenize_word = tokenizer.model.tokenize

    def encode_full(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    def encode_fast(chunk: str) -> list[int]:
        """Skip pre-tokenization (two thirds of the runtime), assuming plain words are only lowercased and trimmed."""
        word_match = _PLAIN_WORD.fullmatch(chunk)
        return (
            [token.id for token in tokenize_word(word_match[1].lower())]
            if word_match
            else encode_full(chunk)
        )

    probe = f"{build_probe_text(tokenizer)} {_LATIN_LETTERS}"
    for encode in (encode_fast, encode_full):
        encoder = ChunkCache(encode, pa.uint32())
        if encoder(pa.array([probe]))[0].tolist() == encode_full(probe):
            return encoder
    raise ValueError(
        f"{tokenizer_file} does not encode words independently of their neighbours."
    )


def _tokenize_and_split_batch(
    tokenizer_file: str, capacity: int, end_id: int, batch: pa.RecordBatch
) -> list:
    ids, offsets = _load_encoder(tokenizer_file)(batch["text"])
    ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
    n_tokens = np.diff(offsets) + 1
    n_pieces = -(-n_tokens // capacity)
    doc_idx = np.repeat(np.arange(len(batch)), n_pieces)
    piece_idx = concat_ranges(0, n_pieces)
    lengths = np.minimum(n_tokens[doc_idx] - piece_idx * capacity, capacity)
    token_ids = from_bytes(ids, ids.itemsize * lengths_to_offsets(lengths), pa.binary())
    return [
        batch["doc_id"].take(doc_idx),
        piece_idx.astype(np.int32),
        piece_idx * capacity,
        lengths,
        token_ids,
    ]


def _pack_pool(
    capacity: int, n_pools: int, steps_per_piece: int, pool: pa.Table
) -> list:
    """Bin-pack one pool. The input ``sequence_id`` is the pool id; output ids start there with a stride of ``n_pools``."""
    pool = pool.sort_by([(name, "ascending") for name in ("length", "doc_id", "piece")])
    bins = solve_bin_packing(
        pool["length"].to_pylist(), capacity, steps_per_piece * len(pool)
    )
    lengths = np.fromiter(chain.from_iterable(bins), np.int64)
    pieces_per_bin = np.fromiter(map(len, bins), np.int64)
    bin_idx = np.repeat(np.arange(len(bins)), pieces_per_bin)
    pool_offsets = lengths_to_offsets(lengths)
    offsets = (
        pool_offsets[:-1] - pool_offsets[lengths_to_offsets(pieces_per_bin)[bin_idx]]
    )
    length_order = np.argsort(lengths, kind="stable")
    return [
        *pool.columns[:-1],
        pool["sequence_id"].to_numpy() + n_pools * bin_idx[length_order],
        offsets[length_order],
    ]
