"""Per-profile views of the flat feeds: listings, slices, sizes, rankings and linkage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionlens.columns import COLLECTIONS_FEED, PREDICTIONS_FEED
from sessionlens.operators.components import connected_components


def all_profiles(events: DataFrame, predictions: DataFrame) -> DataFrame:
    """Every distinct profile id of either feed; exact text, NULL once if present."""
    return events.select("profile_id").unionByName(predictions.select("profile_id")).distinct()


def profile_slice(frame: DataFrame, profile_id: str) -> DataFrame:
    """Rows whose profile_id equals ``profile_id`` exactly; the filter reaches the Parquet scan."""
    return frame.where(F.col("profile_id") == F.lit(profile_id))


def profile_partition_counts(events: DataFrame, predictions: DataFrame) -> DataFrame:
    """Rows per (feed, profile_id); NULL and empty are separate profiles."""
    def counts(frame: DataFrame, feed: str) -> DataFrame:
        return frame.groupBy("profile_id").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(feed).alias("feed"), "profile_id", "row_count"
        )

    return counts(events, COLLECTIONS_FEED).unionByName(counts(predictions, PREDICTIONS_FEED))


def profile_metrics_rollup(events: DataFrame) -> DataFrame:
    """Per profile: distinct sessions, distinct collections and entries (rows)."""
    return events.groupBy("profile_id").agg(
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct("collection_id").alias("collections"),
        F.count(F.lit(1)).alias("entries"),
    )


def top_profiles_by_events(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` non-null profiles with the most entries, ties by profile id, ranked 1..k.

    Counting is a partial aggregation; the ranking is a per-partition top-k merged on one
    task, which holds at most ``k`` rows per partition.
    """
    counts = (
        events.where(F.col("profile_id").isNotNull())
        .groupBy("profile_id")
        .agg(F.count(F.lit(1)).alias("entries"))
    )
    top = counts.orderBy(F.col("entries").desc(), F.col("profile_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("entries").desc(), F.col("profile_id").asc()))
    return top.select(rank.cast("int").alias("rank_no"), "profile_id", "entries")


def _session_links(events: DataFrame, predictions: DataFrame) -> DataFrame:
    """Distinct (session, profile) pairs of both feeds with non-null ids."""
    pairs = events.select("session_id", "profile_id").unionByName(
        predictions.select("session_id", "profile_id")
    )
    return pairs.where(F.col("session_id").isNotNull() & F.col("profile_id").isNotNull()).distinct()


def profile_linkage_components(events: DataFrame, predictions: DataFrame) -> DataFrame:
    """Connected components of profiles linked through shared sessions.

    Nodes are the non-null profiles of both feeds; two profiles are linked when they occur
    with the same non-null session in either feed, so each session links its profiles to its
    smallest one.  ``component_id`` is the least profile id in the component and
    ``component_size`` its number of profiles.
    """
    pairs = _session_links(events, predictions)
    shared = pairs.groupBy("session_id").agg(F.min("profile_id").alias("b"), F.max("profile_id").alias("most")).where("b < most")
    edges = pairs.join(shared, "session_id").select(F.col("profile_id").alias("a"), "b")
    labels = connected_components(edges).select(F.col("node").alias("profile_id"), F.col("component").alias("label"))
    nodes = all_profiles(events, predictions).where(F.col("profile_id").isNotNull())
    assigned = nodes.join(labels, "profile_id", "left").select(
        "profile_id", F.coalesce("label", "profile_id").alias("component_id")
    )
    sizes = assigned.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return assigned.join(sizes, "component_id").select("profile_id", "component_id", "component_size")


# ---- the same results stated in plain SQL over the tables behaviour_events and score_records,
# used by the tests to check the DataFrame plans above.

ALL_PROFILES_SQL = """
SELECT profile_id FROM behaviour_events UNION SELECT profile_id FROM score_records
"""

PROFILE_SLICE_SQL = """
SELECT * FROM behaviour_events WHERE profile_id = 'usr_0c1d5e7a93b24f68'
"""

PROFILE_PARTITION_COUNTS_SQL = """
SELECT 'collections' AS feed, profile_id, count(*) AS row_count FROM behaviour_events GROUP BY profile_id
UNION ALL
SELECT 'predictions' AS feed, profile_id, count(*) AS row_count FROM score_records GROUP BY profile_id
"""

PROFILE_METRICS_ROLLUP_SQL = """
SELECT profile_id, count(DISTINCT session_id) AS sessions, count(DISTINCT collection_id) AS collections,
       count(*) AS entries
FROM behaviour_events GROUP BY profile_id
"""

TOP_PROFILES_BY_EVENTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY entries DESC, profile_id) AS INTEGER) AS rank_no, profile_id, entries
FROM (SELECT profile_id, count(*) AS entries FROM behaviour_events
      WHERE profile_id IS NOT NULL GROUP BY profile_id)
ORDER BY entries DESC, profile_id LIMIT 10
"""
