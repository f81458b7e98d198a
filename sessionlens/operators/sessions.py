"""What sessions tell about who uses an account: overlaps, timing and scores against earlier sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionlens.operators.metrics import KEYS, SESSION_METRICS_SQL, session_metrics

_MS_PER_DAY = 86_400_000

SESSION_CONCURRENCY_SQL = """
WITH spans AS (
    SELECT profile_id, session_id, min(col_timestamp) AS opened, max(col_timestamp) AS closed
    FROM behaviour_events
    WHERE profile_id IS NOT NULL AND session_id IS NOT NULL AND col_timestamp IS NOT NULL
    GROUP BY ALL
), at_start AS (
    SELECT a.profile_id, a.opened, count(DISTINCT b.session_id) AS open_sessions
    FROM (SELECT DISTINCT profile_id, opened FROM spans) a
    JOIN spans b ON a.profile_id = b.profile_id AND a.opened BETWEEN b.opened AND b.closed
    GROUP BY ALL
), peaks AS (
    SELECT profile_id, max(open_sessions) AS peak FROM at_start GROUP BY ALL
)
SELECT p.profile_id,
       (SELECT count(*) FROM spans s WHERE s.profile_id = p.profile_id) AS sessions,
       p.peak AS peak_sessions,
       min(a.opened) AS peak_at
FROM peaks p JOIN at_start a ON a.profile_id = p.profile_id AND a.open_sessions = p.peak
GROUP BY p.profile_id, p.peak
"""


def session_concurrency(events: DataFrame) -> DataFrame:
    """Per profile: its sessions, the most that were open at one instant, and the first instant when that many were.

    A session is open from its first to its last ``col_timestamp``, both included.  Rows with a NULL profile, session or
    time play no part.  Openings and closings are counted per instant and summed along time.  Each day of a profile is summed by
    itself, on top of what was open when it began, so even a profile with very many sessions is spread over many tasks.
    """
    known = events.where("profile_id IS NOT NULL AND session_id IS NOT NULL AND col_timestamp IS NOT NULL")
    spans = known.groupBy("profile_id", "session_id").agg(F.min("col_timestamp").alias("opened"), F.max("col_timestamp").alias("closed"))
    # The instant after a session's last one is the first without it.
    ends = F.explode(F.array(F.struct(F.col("opened").alias("at"), F.lit(1).alias("change")), F.struct((F.col("closed") + 1).alias("at"), F.lit(-1).alias("change"))))
    changes = (
        spans.select("profile_id", ends.alias("end"))
        .groupBy("profile_id", F.col("end.at").alias("at"))
        .agg(F.sum("end.change").alias("change"), F.count_if(F.col("end.change") == 1).alias("opened"))
        .withColumn("day", F.floor(F.col("at") / _MS_PER_DAY))
    )
    earlier_days = Window.partitionBy("profile_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = changes.groupBy("profile_id", "day").agg(F.sum("change").alias("change"), F.sum("opened").alias("sessions"))
    days = days.select("profile_id", "day", "sessions", F.coalesce(F.sum("change").over(earlier_days), F.lit(0)).alias("open_before"))
    within_day = Window.partitionBy("profile_id", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = changes.select("profile_id", "day", "at", F.sum("change").over(within_day).alias("more"))
    highest = running.groupBy("profile_id", "day").agg(F.max(F.struct("more", (-F.col("at")).alias("minus_at"))).alias("highest"))
    peaks = highest.join(days, ["profile_id", "day"]).select(
        "profile_id", "sessions", F.struct((F.col("open_before") + F.col("highest.more")).alias("open"), "highest.minus_at").alias("peak")
    )
    return peaks.groupBy("profile_id").agg(F.sum("sessions").cast("long").alias("sessions"), F.max("peak").alias("peak")).select(
        "profile_id", "sessions", F.col("peak.open").cast("long").alias("peak_sessions"), (-F.col("peak.minus_at")).alias("peak_at")
    )


BEHAVIOUR_RHYTHM_SQL = """
WITH entries AS (
    SELECT DISTINCT * FROM behaviour_events
    WHERE profile_id IS NOT NULL AND session_id IS NOT NULL AND collection_id IS NOT NULL
      AND behaviour_type IS NOT NULL AND "timestamp" IS NOT NULL
), gaps AS (
    SELECT profile_id, session_id, behaviour_type,
           "timestamp" - lag("timestamp") OVER (
               PARTITION BY profile_id, session_id, collection_id, behaviour_type ORDER BY "timestamp") AS gap
    FROM entries
)
SELECT profile_id, session_id, behaviour_type, count(*) AS gaps, median(gap)::DOUBLE AS median_gap_ms
FROM gaps WHERE gap IS NOT NULL GROUP BY ALL
"""


def behaviour_rhythm(events: DataFrame) -> DataFrame:
    """Per profile, session and behaviour type: the number and the exact median of the times between consecutive entries.

    Entries follow each other within one collection.  Rows that are equal in every column count once; rows with a NULL id, type or time
    play no part.  Equal gaps are counted first, so the median needs one row for each different gap.  Rows are dealt out by collection
    and type once, for finding both equal rows and gaps; no task holds all rows of its part of the input.
    """
    ids = ("profile_id", "session_id", "collection_id", "behaviour_type")
    entries = events.where(" AND ".join(f"`{c}` IS NOT NULL" for c in (*ids, "timestamp"))).repartition(*ids).distinct()
    before = F.lag("timestamp").over(Window.partitionBy(*ids).orderBy("timestamp"))
    gaps = entries.select(*ids, (F.col("timestamp") - before).alias("gap")).where("gap IS NOT NULL")
    counted = gaps.groupBy("profile_id", "session_id", "behaviour_type", "gap").agg(F.count(F.lit(1)).alias("n"))
    return counted.groupBy("profile_id", "session_id", "behaviour_type").agg(
        F.sum("n").cast("long").alias("gaps"), F.expr("percentile(gap, 0.5, n)").alias("median_gap_ms")
    )


def _baseline_sql(metrics_sql: str) -> str:
    return f"""
WITH metrics AS ({metrics_sql}), starts AS (
    SELECT session_id, profile_id, min(col_timestamp) AS started_at FROM behaviour_events WHERE col_timestamp IS NOT NULL GROUP BY ALL
), sessions AS (
    SELECT profile_id, session_id, started_at, weighted_mean_model_score AS score
    FROM metrics JOIN starts ON col_session_id = session_id AND col_profile_id = profile_id
    WHERE isfinite(weighted_mean_model_score)
)
SELECT s.*, count(e.score) AS earlier_sessions, avg(e.score) AS earlier_mean, min(e.score) AS earlier_lowest
FROM sessions s LEFT JOIN sessions e ON e.profile_id = s.profile_id AND e.started_at < s.started_at
GROUP BY ALL
"""


SCORE_BASELINE_SQL = _baseline_sql(SESSION_METRICS_SQL)


def score_baseline(events: DataFrame, predictions: DataFrame) -> DataFrame:
    """Each scored session's mean score beside the number, mean and minimum of the same profile's earlier sessions.

    A session starts with its first ``col_timestamp``; sessions that start together aren't earlier than each other.  Sessions
    without ids, start or finite score play no part.
    """
    score = F.col("weighted_mean_model_score")
    metrics = session_metrics(events, predictions).where(F.abs(score) < float("inf"))
    starts = events.where("col_timestamp IS NOT NULL").groupBy("session_id", "profile_id").agg(F.min("col_timestamp").alias("started_at"))
    sessions = metrics.select(F.col(KEYS[0]).alias("session_id"), F.col(KEYS[1]).alias("profile_id"), score.alias("score")).join(starts, ["session_id", "profile_id"])
    earlier = Window.partitionBy("profile_id").orderBy("started_at").rangeBetween(Window.unboundedPreceding, -1)
    return sessions.select(
        "profile_id", "session_id", "started_at", "score",
        F.count("score").over(earlier).alias("earlier_sessions"),
        F.avg("score").over(earlier).alias("earlier_mean"),
        F.min("score").over(earlier).alias("earlier_lowest"),
    )
