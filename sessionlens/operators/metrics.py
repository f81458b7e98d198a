"""Per-session metrics over the flat collections (events) and predictions.

The metrics answer: how did each session score, and how many keystroke predictions failed?
They are keyed by (session, profile) of the events; a prediction belongs to a pair when its
profile and session ids both equal the pair's exactly and are non-null.

Events are never joined to predictions row by row.  Pairing every event with every prediction
of its session would give E x P rows per session, yet each prediction appears E times in such
a join, so E cancels out of both means and the distinct count ignores repeats.  Both sides are
therefore aggregated to one row per (session, profile) first, with map-side partial
aggregation, and joined once; the only metric that depends on E, the failure count of the
event-pair form, is the product e x f of the two sides' counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens.columns import (
    COLLECTION_PREFIX_RENAMES,
    KEYSTROKE_MODEL,
    METRIC_COLUMNS,
    METRIC_PROFILE,
    METRIC_SESSION,
    SWIPE_MODEL,
)
from sessionlens.functions.scores import clean_score, is_failed, is_model

KEYS = [METRIC_SESSION, METRIC_PROFILE]


def prefix_collection_columns(events: DataFrame) -> DataFrame:
    """Rename the flat collection columns with the ``col_`` prefix; absent columns are skipped."""
    present = {old: new for old, new in COLLECTION_PREFIX_RENAMES.items() if old in events.columns}
    return events.withColumnsRenamed(present)


def _event_pairs(events: DataFrame) -> DataFrame:
    """Events aggregated per (session, profile): distinct collections and events with a collection."""
    return events.groupBy(
        F.col("session_id").alias(METRIC_SESSION), F.col("profile_id").alias(METRIC_PROFILE)
    ).agg(
        F.count_distinct("collection_id").alias("number_collection_ids"),
        F.count("collection_id").alias("events_with_collection"),
    )


def _prediction_pairs(
    predictions: DataFrame,
    swipe_model: str = SWIPE_MODEL,
    keystroke_model: str = KEYSTROKE_MODEL,
) -> DataFrame:
    """Predictions that can match an event pair, aggregated per (session, profile).

    Rows with a NULL profile or session can never match and are dropped before the shuffle.
    """
    score = clean_score("score")
    conf = F.col("confidence")
    both = score.isNotNull() & conf.isNotNull()
    return (
        predictions.where(F.col("session_id").isNotNull() & F.col("profile_id").isNotNull())
        .groupBy(F.col("session_id").alias(METRIC_SESSION), F.col("profile_id").alias(METRIC_PROFILE))
        .agg(
            F.sum(F.when(both, score * conf)).alias("weighted_sum"),
            F.sum(conf).alias("confidence_sum"),
            F.sum(F.when(both, conf)).alias("scored_confidence_sum"),
            F.count_if(both).alias("scored_rows"),
            F.count_if(is_model(swipe_model)).alias("swipe_predictions"),
            F.avg(F.when(is_model(swipe_model), score)).alias("mean_swipe_score"),
            F.count_if(is_failed(keystroke_model)).alias("failed_predictions"),
        )
    )


def _weighted_mean(scored_weights_only: bool = False):
    den = F.col("scored_confidence_sum") if scored_weights_only else F.col("confidence_sum")
    return F.when(F.col("scored_rows") > 0, F.try_divide(F.col("weighted_sum"), den))


def _failed_count(unit: str):
    if unit == "event_pair":
        return F.col("events_with_collection") * F.col("failed_predictions")
    if unit == "prediction":
        return F.col("failed_predictions")
    raise ValueError(f"unknown failure unit {unit!r}; use 'event_pair' or 'prediction'")


def session_metrics(
    events: DataFrame,
    predictions: DataFrame,
    *,
    failed_unit: str = "event_pair",
    scored_weights_only: bool = False,
    swipe_model: str = SWIPE_MODEL,
    keystroke_model: str = KEYSTROKE_MODEL,
) -> DataFrame:
    """The four session metrics in one row per (session, profile) of ``events``.

    * ``number_collection_ids``: distinct non-null collection ids of the pair's events.
    * ``weighted_mean_model_score``: sum(score x confidence) over predictions with both set,
      divided by the sum of all non-null confidences (``scored_weights_only`` restricts the
      denominator to scored predictions); NULL when nothing is scored or the sum is 0.
    * ``mean_swipe_score``: mean non-null score of ``swipe_model`` predictions.
    * ``number_failed_keystroke_predictions``: failed ``keystroke_model`` predictions f,
      times the pair's events with a collection id for ``failed_unit="event_pair"`` (the
      many-to-many pairing), or f itself for ``"prediction"``; NULL when f is 0.

    NaN scores count as NULL.  Pairs with a NULL key keep their row and match no prediction.
    """
    ev = _event_pairs(events)
    pr = _prediction_pairs(predictions, swipe_model, keystroke_model)
    joined = ev.join(pr, KEYS, "left")
    failed = F.when(F.col("failed_predictions") > 0, _failed_count(failed_unit))
    return joined.select(
        *KEYS,
        F.col("number_collection_ids"),
        _weighted_mean(scored_weights_only).alias("weighted_mean_model_score"),
        F.col("mean_swipe_score"),
        failed.cast("bigint").alias("number_failed_keystroke_predictions"),
    )


def collections_per_session(events: DataFrame) -> DataFrame:
    """Distinct non-null collection ids per (session, profile); NULL keys are groups too."""
    return _event_pairs(events).select(*KEYS, "number_collection_ids")


def weighted_mean_score(
    events: DataFrame, predictions: DataFrame, *, scored_weights_only: bool = False
) -> DataFrame:
    """Confidence-weighted mean score of every (session, profile) pair of ``events``."""
    pairs = events.select(
        F.col("session_id").alias(METRIC_SESSION), F.col("profile_id").alias(METRIC_PROFILE)
    ).distinct()
    pr = _prediction_pairs(predictions)
    return pairs.join(pr, KEYS, "left").select(
        *KEYS, _weighted_mean(scored_weights_only).alias("weighted_mean_model_score")
    )


def _matched_predictions(events: DataFrame, predictions: DataFrame) -> DataFrame:
    """Prediction aggregates of the pairs that exist in ``events`` (inner join, one row per pair)."""
    pairs = events.select(
        F.col("session_id").alias(METRIC_SESSION), F.col("profile_id").alias(METRIC_PROFILE)
    ).distinct()
    return pairs.join(_prediction_pairs(predictions), KEYS, "inner")


def mean_model_score(
    events: DataFrame, predictions: DataFrame, *, model: str = SWIPE_MODEL
) -> DataFrame:
    """Mean non-null score of ``model`` per event pair that has at least one such prediction."""
    score = clean_score("score")
    pairs = events.select(
        F.col("session_id").alias(METRIC_SESSION), F.col("profile_id").alias(METRIC_PROFILE)
    ).distinct()
    pr = (
        predictions.where(
            F.col("session_id").isNotNull() & F.col("profile_id").isNotNull() & is_model(model)
        )
        .groupBy(F.col("session_id").alias(METRIC_SESSION), F.col("profile_id").alias(METRIC_PROFILE))
        .agg(F.avg(score).alias("mean_swipe_score"))
    )
    return pairs.join(pr, KEYS, "inner")


def failed_predictions(predictions: DataFrame, *, model: str = KEYSTROKE_MODEL) -> DataFrame:
    """Failed predictions of ``model``: exact name match and a NULL or NaN score (set to NULL)."""
    return predictions.where(is_failed(model)).withColumn("score", F.lit(None).cast("double"))


def failed_prediction_count(
    events: DataFrame,
    predictions: DataFrame,
    *,
    model: str = KEYSTROKE_MODEL,
    unit: str = "event_pair",
) -> DataFrame:
    """Failed ``model`` predictions per event pair, only for pairs with at least one failure.

    ``unit="event_pair"`` counts each failure once per event of the pair that has a
    collection id (the many-to-many pairing); ``unit="prediction"`` counts each failure once.
    """
    ev = _event_pairs(events)
    pr = (
        predictions.where(
            F.col("session_id").isNotNull() & F.col("profile_id").isNotNull() & is_failed(model)
        )
        .groupBy(F.col("session_id").alias(METRIC_SESSION), F.col("profile_id").alias(METRIC_PROFILE))
        .agg(F.count(F.lit(1)).alias("failed_predictions"))
    )
    return ev.join(pr, KEYS, "inner").select(
        *KEYS, _failed_count(unit).cast("bigint").alias("number_failed_keystroke_predictions")
    )


def assemble_metrics(
    base: DataFrame, weighted: DataFrame, swipe: DataFrame, failed: DataFrame
) -> DataFrame:
    """Attach single metrics to the per-pair base with left joins on both key columns.

    A metric with no row for the pair, or whose key holds NULL, stays NULL.  Every input is
    already hash-partitioned on the keys by its own aggregation, so the joins add no shuffle
    of the base.
    """
    out = base
    for metric in (weighted, swipe, failed):
        out = out.join(metric, KEYS, "left")
    return out.select(*METRIC_COLUMNS)


def join_events_predictions(events: DataFrame, predictions: DataFrame) -> DataFrame:
    """Every event paired with every prediction of the same profile and session.

    The output is E x P rows per session by definition.  Spark shuffles both sides on
    (profile, session); a session holding a large share of the rows is split across tasks by
    adaptive execution's skew-join handling, with its predictions replicated to each split.
    """
    left = prefix_collection_columns(events)
    right = predictions.where(F.col("session_id").isNotNull() & F.col("profile_id").isNotNull())
    cond = (left["col_profile_id"] == right["profile_id"]) & (
        left["col_session_id"] == right["session_id"]
    )
    return left.join(right, cond, "left")


# ---- the same results stated in plain SQL over the tables behaviour_events and score_records,
# used by the tests to check the DataFrame plans above.

_MATCHED_PREDICTIONS_SQL = """
    SELECT session_id, profile_id, model_name, confidence,
           CASE WHEN isnan(score) THEN NULL ELSE score END AS score
    FROM score_records
    WHERE session_id IS NOT NULL AND profile_id IS NOT NULL
"""

SESSION_METRICS_SQL = f"""
WITH ev AS (
    SELECT session_id AS col_session_id, profile_id AS col_profile_id,
           count(DISTINCT collection_id) AS number_collection_ids,
           count(collection_id) AS e
    FROM behaviour_events GROUP BY session_id, profile_id
), pr AS (
    SELECT session_id, profile_id,
           sum(CASE WHEN score IS NOT NULL AND confidence IS NOT NULL THEN score * confidence END) AS ws,
           sum(confidence) AS cs,
           count(CASE WHEN score IS NOT NULL AND confidence IS NOT NULL THEN 1 END) AS n,
           avg(CASE WHEN model_name = 'swipe_model' THEN score END) AS swipe,
           count(CASE WHEN model_name = 'keystrokes_model' AND score IS NULL THEN 1 END) AS f
    FROM ({_MATCHED_PREDICTIONS_SQL}) GROUP BY session_id, profile_id
)
SELECT ev.col_session_id, ev.col_profile_id, ev.number_collection_ids,
       CASE WHEN pr.n > 0 AND pr.cs <> 0 THEN pr.ws / pr.cs END AS weighted_mean_model_score,
       pr.swipe AS mean_swipe_score,
       CASE WHEN pr.f > 0 THEN ev.e * pr.f END AS number_failed_keystroke_predictions
FROM ev LEFT JOIN pr ON ev.col_session_id = pr.session_id AND ev.col_profile_id = pr.profile_id
"""

COLLECTIONS_PER_SESSION_SQL = """
SELECT session_id AS col_session_id, profile_id AS col_profile_id,
       count(DISTINCT collection_id) AS number_collection_ids
FROM behaviour_events GROUP BY session_id, profile_id
"""


def _weighted_mean_sql(denominator: str) -> str:
    return f"""
WITH pairs AS (SELECT DISTINCT session_id, profile_id FROM behaviour_events),
pr AS (
    SELECT session_id, profile_id,
           sum(CASE WHEN score IS NOT NULL AND confidence IS NOT NULL THEN score * confidence END) AS ws,
           sum({denominator}) AS cs,
           count(CASE WHEN score IS NOT NULL AND confidence IS NOT NULL THEN 1 END) AS n
    FROM ({_MATCHED_PREDICTIONS_SQL}) GROUP BY session_id, profile_id
)
SELECT pairs.session_id AS col_session_id, pairs.profile_id AS col_profile_id,
       CASE WHEN pr.n > 0 AND pr.cs <> 0 THEN pr.ws / pr.cs END AS weighted_mean_model_score
FROM pairs LEFT JOIN pr ON pairs.session_id = pr.session_id AND pairs.profile_id = pr.profile_id
"""


WEIGHTED_MEAN_SCORE_SQL = _weighted_mean_sql("confidence")
WEIGHTED_MEAN_SCORED_ONLY_SQL = _weighted_mean_sql(
    "CASE WHEN score IS NOT NULL AND confidence IS NOT NULL THEN confidence END"
)

MEAN_SWIPE_SCORE_SQL = f"""
WITH pairs AS (SELECT DISTINCT session_id, profile_id FROM behaviour_events)
SELECT pairs.session_id AS col_session_id, pairs.profile_id AS col_profile_id,
       avg(pr.score) AS mean_swipe_score
FROM pairs JOIN ({_MATCHED_PREDICTIONS_SQL}) pr
  ON pairs.session_id = pr.session_id AND pairs.profile_id = pr.profile_id
WHERE pr.model_name = 'swipe_model'
GROUP BY pairs.session_id, pairs.profile_id
"""

FAILED_PREDICTIONS_SQL = """
SELECT profile_id, session_id, collection_id, model_name, CAST(NULL AS DOUBLE) AS score, confidence
FROM score_records
WHERE model_name = 'keystrokes_model' AND (score IS NULL OR isnan(score))
"""


def _failed_count_sql(per_event: bool) -> str:
    value = "ev.e * pr.f" if per_event else "pr.f"
    return f"""
WITH ev AS (
    SELECT session_id, profile_id, count(collection_id) AS e
    FROM behaviour_events GROUP BY session_id, profile_id
), pr AS (
    SELECT session_id, profile_id, count(*) AS f
    FROM ({_MATCHED_PREDICTIONS_SQL})
    WHERE model_name = 'keystrokes_model' AND score IS NULL
    GROUP BY session_id, profile_id
)
SELECT ev.session_id AS col_session_id, ev.profile_id AS col_profile_id,
       {value} AS number_failed_keystroke_predictions
FROM ev JOIN pr ON ev.session_id = pr.session_id AND ev.profile_id = pr.profile_id
"""


FAILED_KEYSTROKE_COUNT_SQL = _failed_count_sql(per_event=True)
FAILED_KEYSTROKE_COUNT_PER_PREDICTION_SQL = _failed_count_sql(per_event=False)

PREFIX_COLLECTION_COLUMNS_SQL = """
SELECT profile_id AS col_profile_id, session_id AS col_session_id, collection_id AS col_collection_id,
       col_timestamp, behaviour_type AS col_behaviour_type, timestamp AS col_behaviour_timestamp,
       x AS col_x, y AS col_y, key_hash AS col_key_hash, pressure
FROM behaviour_events
"""

JOIN_EVENTS_PREDICTIONS_SQL = f"""
SELECT ev.*, pr.*
FROM ({PREFIX_COLLECTION_COLUMNS_SQL}) ev
LEFT JOIN score_records pr
  ON ev.col_profile_id = pr.profile_id AND ev.col_session_id = pr.session_id
"""
