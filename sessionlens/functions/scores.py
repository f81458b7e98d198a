"""Column expressions over prediction scores, kept JVM-side so they stay inside codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_score(score: Column | str = "score") -> Column:
    """The score with NaN read as NULL: a NaN score is a failed prediction, like NULL."""
    s = F.col(score) if isinstance(score, str) else score
    return F.when(F.isnan(s), F.lit(None).cast("double")).otherwise(s)


def is_model(model: str, model_col: str = "model_name") -> Column:
    """Exact, case-sensitive match of the model name; NULL names never match."""
    return F.coalesce(F.col(model_col) == F.lit(model), F.lit(False))


def is_failed(model: str, score: Column | str = "score", model_col: str = "model_name") -> Column:
    """A failed prediction of ``model``: the name matches exactly and the score is NULL or NaN."""
    return is_model(model, model_col) & clean_score(score).isNull()


def is_blank(value: Column | str) -> Column:
    """NULL, empty or made only of white space (spaces, tabs, line breaks)."""
    v = F.col(value) if isinstance(value, str) else value
    return v.isNull() | v.rlike(r"^\s*$")
