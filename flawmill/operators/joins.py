"""Join helpers that broadcast based on measured size and handle key skew with salting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64

from flawmill.operators.frames import MaterialisedFrame, get_shuffle_partitions

MAX_BROADCAST_BYTES_KEY = "spark.flawmill.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def fits_broadcast(frame: MaterialisedFrame) -> bool:
    """Return whether the frame's measured size is within the broadcast threshold."""
    return frame.n_bytes <= int(
        frame.rows.sparkSession.conf.get(
            MAX_BROADCAST_BYTES_KEY, str(DEFAULT_BROADCAST_BYTES)
        )
    )


def broadcast_if_small(frame: MaterialisedFrame) -> DataFrame:
    """Return the DataFrame with a broadcast hint if it fits, otherwise a sort-merge hint, which shuffles both sides."""
    return broadcast(frame.rows) if fits_broadcast(frame) else frame.rows.hint("merge")


def join_dimension(
    fact_df: DataFrame,
    dimension: MaterialisedFrame,
    join_keys: list[str],
    how: str = "inner",
) -> DataFrame:
    """Join a potentially skewed fact table to a dimension with one row per key.

    Broadcasts the dimension if it is small enough, otherwise falls back to ``salted_join``.
    """
    if fits_broadcast(dimension):
        return fact_df.join(broadcast(dimension.rows), join_keys, how)
    return salted_join(fact_df, dimension.rows, join_keys, how)


def salted_join(
    fact_df: DataFrame,
    dimension_df: DataFrame,
    join_keys: list[str],
    how: str,
    join_hint: str = "merge",
) -> DataFrame:
    """Join with a salt hashed from each fact row, replicating dimension rows only for salts that occur for their key."""
    salted_fact_df = fact_df.withColumn(
        "salt", pmod(xxhash64(*fact_df.columns), lit(get_shuffle_partitions(fact_df)))
    )
    salted_dimension_df = (
        salted_fact_df.select(*join_keys, "salt")
        .distinct()
        .join(dimension_df.hint(join_hint), join_keys)
    )
    return salted_fact_df.join(
        salted_dimension_df.hint(join_hint), [*join_keys, "salt"], how
    ).drop("salt")
