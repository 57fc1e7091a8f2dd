"""Synthetic test documents and reference implementations of several corpus operators."""

import random
import re
from collections import Counter

import duckdb
import pyarrow as pa
from pyspark.sql.functions import lit

# Column names the operators use internally, added to test inputs to catch name collisions.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "digest",
        "checksum",
        "positions",
        "cut",
        "profile",
        "kept",
        "size",
        "shard",
        "slot",
        "salt",
        "score",
    ),
    *(
        "node",
        "label",
        "class_id",
        "class_size",
        "leads",
        "length",
        "n",
        "word",
        "n_edits",
        "canonical",
        "found",
    ),
)
_SYLLABLES = ("ka", "lo", "mi", "ne", "su", "tra", "vé", "or", "ich", "un", "pe", "dra")


def generate_text(seed, n_words):
    """Generate random words from a vocabulary large enough that phrases do not repeat by chance."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def replace_random_words(text, seed, n_edits):
    """Replace `n_edits` randomly chosen words with unique tokens."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def generate_edge_case_texts(n_texts):
    """Generate random texts from fragments that exercise tokenizer splitting, merging and normalization."""
    fragments = (
        *(
            " ",
            " ",
            "  ",
            "\n",
            "\n\n",
            "\t",
            "\r",
            "\x0b",
            "\x1c",
            "\x85",
            "\u00a0",
            "\u2003",
            "\u3000",
            "\u180e",
        ),
        *(
            "'",
            "'s",
            "'re",
            "'ll",
            "'ve",
            ".",
            ",",
            "!?",
            "...",
            "<",
            "|>",
            "<|endoftext|>",
            "<|startoftext|>",
            "\x00",
        ),
        *(
            "the",
            "The",
            "ing",
            "international",
            "aaaaa",
            "7",
            "2024",
            "é",
            "e\u0301",
            "\u0301",
            "İ",
        ),
        *("ΟΔΟΣ", "ß", "µ", "東京", "。", "🙂"),
    )
    rng = random.Random(0)
    return [
        "".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(n_texts)
    ]


EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r "),
    (None, generate_text(9001, 60)),
    (None, None),
    (9004, generate_text(9002, 70)),
    (9004, generate_text(9002, 70)),
    (9005, generate_text(9003, 55)),
    (9005, generate_text(9004, 55)),
    (-7, "Ünï\u00a0cödé 東京 🙂\x00 ÀB\x1fc\r\nÀB\x1fc\r\n#|<"),
    (9006, "x" * 5_000),
    (9007, generate_text(9005, 30_000)),
]


def create_corpus_df(spark, rows, column_names=("doc_id", "text"), n_partitions=3):
    """Create a DataFrame from (id, text) rows, adding columns that collide with the operators' internal names."""
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    table = pa.table([ids, texts], list(column_names))
    df = spark.createDataFrame(table).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("extra"))
    )
    return df.repartition(n_partitions)


def collect_row_counts(df, *column_names):
    """Collect the rows into a Counter of tuples for order-independent comparison."""
    table = (df.select(*column_names) if column_names else df).toArrow()
    return Counter(zip(*(column.to_pylist() for column in table.columns), strict=True))


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_ngrams(words, ngram_size):
    return [
        tuple(words[start : start + ngram_size])
        for start in range(len(words) - ngram_size + 1)
    ]


def run_sql(data_dir, sql, **tables):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table().to_pylist()


def remove_duplicate_spans(rows, ngram_size):
    """Yield each row's words, dropping those covered by an n-gram that also occurs in a document with a lower ID."""
    min_doc_ids = {}
    for doc_id, text in rows:
        for ngram in (
            get_ngrams(split_words(text), ngram_size) if doc_id is not None else ()
        ):
            min_doc_ids[ngram] = min(min_doc_ids.get(ngram, doc_id), doc_id)
    for doc_id, text in rows:
        words, duplicate_positions = split_words(text), set()
        for start, ngram in enumerate(get_ngrams(words, ngram_size)):
            if doc_id is not None and min_doc_ids[ngram] < doc_id:
                duplicate_positions.update(range(start, start + ngram_size))
        yield [
            word
            for position, word in enumerate(words)
            if position not in duplicate_positions
        ]


def find_similarity_clusters(rows):
    """Return the row indices in each row's connected component, linking all pairs with weighted Jaccard >= 0.8."""
    tokenized_texts = [split_words((text or "").lower()) for _, text in rows]
    bags = [
        Counter(get_ngrams(words, 5) or [tuple(words)]) for words in tokenized_texts
    ]
    shingle_sets = [
        {
            hash((shingle, occurrence))
            for shingle, count in bag.items()
            for occurrence in range(count)
        }
        for bag in bags
    ]
    clusters = [{i} for i in range(len(rows))]
    for i, left in enumerate(shingle_sets):
        for j, right in enumerate(shingle_sets[:i]):
            if clusters[i] is not clusters[j] and 9 * len(left & right) >= 4 * (
                len(left) + len(right)
            ):
                merged = clusters[i] | clusters[j]
                for member in merged:
                    clusters[member] = merged
    return clusters
