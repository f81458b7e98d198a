"""Column names, model names and report labels shared by every module."""

from __future__ import annotations

from sessionlens.functions.jsonl import BAD_SHAPE, BLANK, MALFORMED, MISSING_TIMESTAMP

# Identifier columns of both flat feeds.
PROFILE = "profile_id"
SESSION = "session_id"
COLLECTION = "collection_id"
IDS = (PROFILE, SESSION, COLLECTION)

# Flat collections: one row per behaviour entry.
EVENT_COLUMNS = (
    "profile_id", "session_id", "collection_id", "col_timestamp", "behaviour_type",
    "timestamp", "x", "y", "key_hash", "pressure",
)
# Flat predictions: one row per model prediction.
PREDICTION_COLUMNS = ("profile_id", "session_id", "collection_id", "model_name", "score", "confidence")

# Model names the session metrics single out; matched exactly and case-sensitively.
SWIPE_MODEL = "swipe_model"
KEYSTROKE_MODEL = "keystrokes_model"

# Session metrics are keyed by these two columns.
METRIC_SESSION = "col_session_id"
METRIC_PROFILE = "col_profile_id"
METRIC_KEYS = (METRIC_SESSION, METRIC_PROFILE)
METRIC_COLUMNS = (
    "col_session_id", "col_profile_id", "number_collection_ids",
    "weighted_mean_model_score", "mean_swipe_score", "number_failed_keystroke_predictions",
)

# Renames applied to the flat collections before they meet the predictions.
COLLECTION_PREFIX_RENAMES = {
    "profile_id": "col_profile_id",
    "session_id": "col_session_id",
    "collection_id": "col_collection_id",
    "behaviour_type": "col_behaviour_type",
    "timestamp": "col_behaviour_timestamp",
    "x": "col_x",
    "y": "col_y",
    "key_hash": "col_key_hash",
}

# Feed labels used wherever rows of both feeds share one table.
COLLECTIONS_FEED = "collections"
PREDICTIONS_FEED = "predictions"

# Labels of the data-quality reports, in report order.
MISSING_ID_LABELS = (
    ("Collections_Profile_ID", COLLECTIONS_FEED, PROFILE),
    ("Predictions_Profile_ID", PREDICTIONS_FEED, PROFILE),
    ("Collections_Session_ID", COLLECTIONS_FEED, SESSION),
    ("Predictions_Session_ID", PREDICTIONS_FEED, SESSION),
    ("Collections_Collection_ID", COLLECTIONS_FEED, COLLECTION),
    ("Predictions_Collection_ID", PREDICTIONS_FEED, COLLECTION),
)
CONFLICT_LABELS = {COLLECTIONS_FEED: "Collections_Session_ID", PREDICTIONS_FEED: "Predictions_Session_ID"}
MISSING_IN_PREDICTIONS = "Missing_in_Predictions"
MISSING_IN_COLLECTIONS = "Missing_in_Collections"
MISSING_BEHAVIOUR_TYPE = "Collections_Missing_Behaviour_Type"
MISSING_MODEL_NAME = "Predictions_Missing_Model_Names"

# Reject reasons of the raw-line ingest, in the order they are tested; defined beside the
# line check that assigns them.
REJECT_REASONS = (BLANK, MALFORMED, BAD_SHAPE, MISSING_TIMESTAMP)
