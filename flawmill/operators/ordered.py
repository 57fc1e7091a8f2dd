"""Running aggregates and row numbers over groups that may be too large for one task.

A plain window would sort an entire group in one task. Instead, rows are range-partitioned into consecutive
*chunks*. The window runs within each chunk, and the contribution of the other chunks comes from one summary
row per group and chunk.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    greatest,
    least,
    lit,
    row_number,
    spark_partition_id,
    zeroifnull,
)

from flawmill.functions.columns import alias_columns
from flawmill.operators.frames import checkpoint

# Maps each aggregate to the function that merges two of its partial results.
_MERGE_FUNCTIONS = {
    F.sum: lambda a, b: zeroifnull(a) + zeroifnull(b),
    F.max: greatest,
    F.min: least,
}


@dataclass(frozen=True)
class RunningAggregate:
    """A running ``F.sum``, ``F.max`` or ``F.min`` over the preceding rows, or the following rows if ``ahead`` is set.

    The current row is excluded, and an empty sum is 0. To get the previous row, take the maximum of a struct
    whose leading fields are the ordering columns.
    """

    aggregate: Callable[[Column | str], Column]
    value: Column | str
    ahead: bool = False

    def over(
        self,
        value: Column | str,
        partition_cols: Sequence[str],
        order_cols: Sequence[str],
    ) -> Column:
        """Build the window expression. ``ahead`` sorts descending, since Spark recomputes a shrinking frame per row."""
        window = Window.partitionBy(*partition_cols).orderBy(
            *map(desc if self.ahead else asc, order_cols)
        )
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def with_range_chunks(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Range-partition rows into evenly sized chunks and add a ``chunk`` ID that increases with ``order_cols``.

    Range boundaries are sampled, so the result is checkpointed to ensure that all consumers see the same chunks.
    """
    return checkpoint(
        df.repartitionByRange(*order_cols).withColumn("chunk", spark_partition_id())
    )


def with_running_aggregates(
    chunked_df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    /,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates grouped by ``keys``. Within a group, ``chunk`` must increase with ``order_cols``."""
    chunk_keys = [*keys, "chunk"]
    chunk_totals = {
        name: spec.aggregate(spec.value) for name, spec in aggregates.items()
    }
    carry_cols = {
        f"{name}_carried": spec.over(name, keys, ["chunk"])
        for name, spec in aggregates.items()
    }
    carry_df = (
        chunked_df.groupBy(chunk_keys)
        .agg(*alias_columns(chunk_totals))
        .select(*chunk_keys, *alias_columns(carry_cols))
    )
    return (
        chunked_df.withColumns(
            {
                name: spec.over(spec.value, chunk_keys, order_cols)
                for name, spec in aggregates.items()
            }
        )
        .join(carry_df.dropna(how="all", subset=list(carry_cols)), chunk_keys, "left")
        .withColumns(
            {
                name: _MERGE_FUNCTIONS[spec.aggregate](name, f"{name}_carried")
                for name, spec in aggregates.items()
            }
        )
        .drop(*carry_cols)
    )


def global_row_number(chunked_df: DataFrame, order_cols: Sequence[str]) -> Column:
    """Return a 1-based global row number for ``with_range_chunks`` output. Collects one count per chunk to the driver."""
    chunk_sizes = dict(chunked_df.groupBy("chunk").count().collect())
    offsets = accumulate(
        (chunk_sizes.get(chunk, 0) for chunk in range(max(chunk_sizes, default=0))),
        initial=0,
    )
    chunk_offset = lit(np.fromiter(offsets, np.int64))[col("chunk")]
    return chunk_offset + row_number().over(
        Window.partitionBy("chunk").orderBy(*order_cols)
    )
