"""The data lake: NDJSON partitioned by year, between the extract stage and the warehouse.

Records are stored in ``zone=records/year=YYYY``, and files that produced no record in ``zone=quarantine/year=YYYY``.
A single write populates both, so every document is parsed once and the two zones always reflect the same run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    from_json,
    monotonically_increasing_id,
    substring_index,
)

from flawmill.session import configure
from flawmill.sources import storage
from flawmill.sources.builds import Build, VersionedDataset, is_partition_in_years

RECORDS, QUARANTINE = "records", "quarantine"


class Lake(VersionedDataset):
    """A versioned NDJSON dataset under ``folder``, partitioned by zone and year."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder, "text", lineSep="\n")

    def write(self, lines_df: DataFrame, years: Sequence[int] | None = None) -> None:
        """Overwrite the given years, or the entire lake, with ``lines_df`` (zone, year, line_text)."""
        self.publish(
            self.stage_years(
                lines_df.select("zone", "year", "line_text"), years, ["zone", "year"]
            )
        )

    def years(self) -> list[int]:
        """Return the years that have records, in ascending order."""
        return sorted(
            int(partition.rpartition("=")[2])
            for partition in self._zone(RECORDS).partitions
        )

    def lines(self, years: Sequence[int] | None = None) -> DataFrame:
        """Read the raw record lines and their ``lake_year`` for the given years (all by default)."""
        pruned_build = self._zone(RECORDS).within(
            lambda partition: not years or is_partition_in_years(partition, years)
        )
        return self.rows_of(pruned_build).select(
            col("year").alias("lake_year"), "line_text"
        )

    def quarantined(self) -> DataFrame:
        """Return the files that produced no record, with the quarantine reason."""
        file_struct = from_json(
            "line_text", "file_path string, reason string, body string"
        )
        return (
            self.rows_of(self._zone(QUARANTINE))
            .withColumn("file", file_struct)
            .select("file.*", "year")
        )

    def _zone(self, zone: str) -> Build:
        return self.current().within(
            lambda partition: partition.startswith(f"zone={zone}/")
        )


def read_delivered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lake files NDjson_files/YYYY/*.ndjson delivered by another producer, as (file_path, line_no, line_text).

    Large files stay splittable and their lines are not sorted: a line's number is its position in its
    split plus the number of lines in the file's earlier splits.
    """
    raw_df = configure(spark).read.text(
        f"{folder}/NDjson_files/[0-9][0-9][0-9][0-9]/*.ndjson", lineSep="\n"
    )
    lines_df = raw_df.select(
        substring_index(storage.source_file_path(), "/", -3).alias("file_path"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("position"),
        col("value").alias("line_text"),
    )
    last_line_no = F.sum(count("*")).over(
        Window.partitionBy("file_path").orderBy("split")
    )
    offsets_df = lines_df.groupBy("file_path", "split").agg(
        (last_line_no - F.max("position")).alias("shift")
    )
    line_no = col("position") + col("shift")
    return lines_df.join(offsets_df, ["file_path", "split"]).select(
        "file_path", line_no.alias("line_no"), "line_text"
    )
