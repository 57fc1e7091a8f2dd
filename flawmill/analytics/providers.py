"""Report on the providers that add containers to advisories and the data each would supply as the enricher."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_position,
    array_remove,
    col,
    count,
    count_if,
    explode,
    reverse,
    size,
)

from flawmill.functions.columns import evaluate_once
from flawmill.operators import affected, assessments, triage
from flawmill.operators.documents import (
    ENRICHER,
    get_enrichment_title,
    get_provider_fields,
    parse_published_documents,
)
from flawmill.operators.frames import materialise_with_stats
from flawmill.sources.tables import read_for_parsing

log = logging.getLogger(__name__)


def summarize_provider_titles(files: DataFrame) -> DataFrame:
    """Count each title's containers and documents, and the documents it would enrich with KEV, triage, score or CWE data.

    Logs a warning if no document has the configured title, since all jobs would then silently find no enrichment.
    """
    title = col("title")
    titles = col("titles")
    configured_title = get_enrichment_title(files.sparkSession)
    decision = triage.standard_answers()["ssvc_decision"]
    score = evaluate_once(
        assessments.select_applied_assessments(assessments.SCORE_FIELDS),
        assessments.score,
    )
    count_conditions = {
        "n_kev": triage.kev()["cisa_kev"],
        "n_triaged": decision != "",
        "n_act": decision == "Act",
        "n_score_source": score["score_source"] == ENRICHER,
        "n_cwe_source": affected.weakness()["cwe_source"] == ENRICHER,
    }
    title_summary = materialise_with_stats(
        parse_published_documents(files)
        .withColumn("titles", get_provider_fields("title", "string"))
        .withColumn("title", explode(array_distinct(array_compact(titles))))
        .withColumn(
            "enrichment_at",
            (size(titles) - array_position(reverse(titles), title)).cast("int"),
        )
        .groupBy(title, (title == configured_title).alias("is_configured"))
        .agg(
            F.sum(size(titles) - size(array_remove(titles, title))).alias(
                "n_containers"
            ),
            count("*").alias("n_documents"),
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ),
        ),
        n_configured=count_if("is_configured"),
    )
    if not title_summary.totals["n_configured"]:
        log.warning(
            "No document has a container titled %r, so none has triage or KEV data",
            configured_title,
        )
    return title_summary.rows


def provider_title_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """List provider titles and the enrichment each would supply, to catch a misconfigured title."""
    return summarize_provider_titles(
        read_for_parsing(spark, data_dir, "advisory_files")
    )
