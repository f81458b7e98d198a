"""Monitoring reports over the flat feeds: coverage, spans, repeats and score summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens.functions.scores import clean_score


def behaviour_type_counts(events: DataFrame) -> DataFrame:
    """Entries per (session, profile, behaviour_type); NULL is a group value in each."""
    return events.groupBy("session_id", "profile_id", "behaviour_type").agg(
        F.count(F.lit(1)).alias("entries")
    )


def collection_event_span(events: DataFrame) -> DataFrame:
    """Per non-null collection: entries and the first and last entry time as recorded."""
    return (
        events.where(F.col("collection_id").isNotNull())
        .groupBy("collection_id")
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.min("timestamp").alias("first_ts"),
            F.max("timestamp").alias("last_ts"),
        )
        .withColumn("span_ms", F.col("last_ts") - F.col("first_ts"))
    )


def predictions_without_collection(events: DataFrame, predictions: DataFrame) -> DataFrame:
    """Predictions naming a non-null collection id that no event carries (NULLs ignored)."""
    known = events.select("collection_id").where(F.col("collection_id").isNotNull()).distinct()
    return predictions.where(F.col("collection_id").isNotNull()).join(known, "collection_id", "left_anti").select(
        *predictions.columns
    )


def duplicate_row_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, distinct rows and repeated rows.

    Rows are grouped on every column (NULL equals NULL, NaN equals NaN in Spark grouping),
    and the group sizes are summed, so one pass gives both counts.  Rows are dealt out before they
    are grouped: hardly any are equal, so a task that grouped its part of the input first would hold all of it.
    """
    parts = []
    for name, frame in tables.items():
        groups = frame.repartition(*frame.columns).groupBy(*frame.columns).agg(F.count(F.lit(1)).alias("n"))
        parts.append(
            groups.agg(
                F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_rows"),
                F.count(F.lit(1)).alias("distinct_rows"),
            ).select(
                F.lit(name).alias("table_name"),
                "total_rows",
                "distinct_rows",
                (F.col("total_rows") - F.col("distinct_rows")).alias("repeated_rows"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def session_coverage_report(events: DataFrame, predictions: DataFrame) -> DataFrame:
    """Per non-null session of either feed: rows in each feed and whether it appears there."""
    tagged = events.select("session_id", F.lit(1).alias("e"), F.lit(0).alias("p")).unionByName(
        predictions.select("session_id", F.lit(0).alias("e"), F.lit(1).alias("p"))
    )
    counts = (
        tagged.where(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(F.sum("e").cast("bigint").alias("events"), F.sum("p").cast("bigint").alias("predictions"))
    )
    return counts.withColumns(
        {"in_collections": F.col("events") > 0, "in_predictions": F.col("predictions") > 0}
    )


def _score_summary(frame: DataFrame, keys: list) -> DataFrame:
    score = clean_score("score")
    conf = F.col("confidence")
    both = score.isNotNull() & conf.isNotNull()
    return frame.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("predictions"),
        F.count_if(score.isNull()).alias("failed"),
        F.avg(score).alias("mean_score"),
        F.when(
            F.count_if(both) > 0, F.try_divide(F.sum(F.when(both, score * conf)), F.sum(conf))
        ).alias("weighted_mean_score"),
    )


def model_score_summary(predictions: DataFrame) -> DataFrame:
    """Per model name: predictions, failures, mean score and confidence-weighted mean score."""
    return _score_summary(predictions, ["model_name"])


def approx_collections_per_session(events: DataFrame, *, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct collections per (session, profile) with a HyperLogLog++ sketch.

    Sketches merge map-side, so no task ever holds a pair's full set of collection ids.
    """
    return events.groupBy(
        F.col("session_id").alias("col_session_id"), F.col("profile_id").alias("col_profile_id")
    ).agg(F.approx_count_distinct("collection_id", rsd).alias("number_collection_ids"))


def approx_score_quantiles(predictions: DataFrame, *, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 score per model name from mergeable quantile sketches.

    Only scores that are neither NULL nor NaN are used; models without any give no row.
    Each estimate is an observed score whose rank is within n / ``accuracy`` of the target.
    """
    score = clean_score("score")
    q = F.percentile_approx(score, [0.5, 0.9, 0.99], accuracy)
    return (
        predictions.where(score.isNotNull())
        .groupBy("model_name")
        .agg(q.alias("q"))
        .select("model_name", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


# ---- the same results stated in plain SQL over the tables behaviour_events and score_records,
# used by the tests to check the DataFrame plans above.

MODEL_SCORE_SUMMARY_SQL = """
WITH p AS (SELECT model_name, confidence, CASE WHEN isnan(score) THEN NULL ELSE score END AS score
           FROM score_records)
SELECT model_name, count(*) AS predictions, count(*) - count(score) AS failed, avg(score) AS mean_score,
       CASE WHEN count(CASE WHEN score IS NOT NULL AND confidence IS NOT NULL THEN 1 END) > 0
             AND sum(confidence) <> 0
            THEN sum(CASE WHEN score IS NOT NULL AND confidence IS NOT NULL THEN score * confidence END)
                 / sum(confidence) END AS weighted_mean_score
FROM p GROUP BY model_name
"""

BEHAVIOUR_TYPE_COUNTS_SQL = """
SELECT session_id, profile_id, behaviour_type, count(*) AS entries
FROM behaviour_events GROUP BY session_id, profile_id, behaviour_type
"""

COLLECTION_EVENT_SPAN_SQL = """
SELECT collection_id, count(*) AS entries, min(timestamp) AS first_ts, max(timestamp) AS last_ts,
       max(timestamp) - min(timestamp) AS span_ms
FROM behaviour_events WHERE collection_id IS NOT NULL GROUP BY collection_id
"""

PREDICTIONS_WITHOUT_COLLECTION_SQL = """
SELECT * FROM score_records p
WHERE collection_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM behaviour_events e WHERE e.collection_id = p.collection_id)
"""

DUPLICATE_ROW_REPORT_SQL = """
SELECT 'behaviour_events' AS table_name, (SELECT count(*) FROM behaviour_events) AS total_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM behaviour_events)) AS distinct_rows,
       (SELECT count(*) FROM behaviour_events) - (SELECT count(*) FROM (SELECT DISTINCT * FROM behaviour_events))
           AS repeated_rows
UNION ALL
SELECT 'score_records', (SELECT count(*) FROM score_records),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM score_records)),
       (SELECT count(*) FROM score_records) - (SELECT count(*) FROM (SELECT DISTINCT * FROM score_records))
"""

SESSION_COVERAGE_REPORT_SQL = """
WITH e AS (SELECT session_id, count(*) AS n FROM behaviour_events WHERE session_id IS NOT NULL GROUP BY session_id),
     p AS (SELECT session_id, count(*) AS n FROM score_records WHERE session_id IS NOT NULL GROUP BY session_id)
SELECT coalesce(e.session_id, p.session_id) AS session_id, coalesce(e.n, 0) AS events,
       coalesce(p.n, 0) AS predictions, coalesce(e.n, 0) > 0 AS in_collections, coalesce(p.n, 0) > 0 AS in_predictions
FROM e FULL OUTER JOIN p ON e.session_id = p.session_id
"""
