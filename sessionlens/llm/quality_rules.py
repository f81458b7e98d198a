"""Quality rules: a decision list of readable threshold rules, learned from labelled documents.

Every document is described by counts and ratios that Spark's own functions compute.  Sequential
covering then learns rules such as ``symbol_ratio >= 0.4 AND n_words >= 35``: a rule grows by the
condition with the highest information gain, is pruned on rows kept aside, and the rows it covers
leave the training set before the next rule grows.  The result is one ordered CASE expression.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlens.staging import stage

_SPACE = " \t\n\x0b\f\r"
_SPACE_CLASS = r"[ \t\n\x0B\f\r]"
WINDOW = 8
"""Words in a repeated run are found by windows of this many words."""

FEATURES = (
    "n_words", "mean_word_length", "symbol_ratio", "duplicate_line_ratio", "repeat_ratio",
    "distinct_ratio",
)


def _neighbours(array: str, shift: int, combine: Callable[[Column, Column], Column]) -> Column:
    """``combine`` of every item and the one ``shift`` places later; as many as there are such pairs."""
    pairs = F.greatest(F.size(array) - shift, F.lit(0))
    return F.zip_with(F.slice(array, 1, pairs), F.slice(array, 1 + shift, pairs), combine)


def with_statistics(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with its other columns packed in ``row`` and the statistics beside them.

    NULL and empty texts have no words: all their counts are 0 and all their ratios 0.
    ``n_repeat_words`` counts words inside any 8-word window found twice or more in the text.
    """
    whole = F.coalesce(F.col("row")[text], F.lit(""))
    trimmed = F.btrim(whole, F.lit(_SPACE))
    base = documents.select(F.struct(*documents.columns).alias("row")).select(
        "row",
        F.when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, _SPACE_CLASS + "+"))
        .alias("words"),
        F.length(F.regexp_replace(whole, r"[^#*$%&|<>]+", "")).alias("n_symbols"),
        F.filter(F.split(whole, "\n"), lambda line: F.btrim(line, F.lit(_SPACE)) != "").alias("lines"),
    )
    # Hashes of one word, then of runs of 2, 4 and 8 words, each from two neighbouring shorter runs.
    hashed = base.withColumn("windows", F.transform("words", lambda word: F.xxhash64(word)))
    for shift in (1, 2, 4):
        hashed = hashed.withColumn("windows", _neighbours("windows", shift, lambda a, b: F.xxhash64(a, b)))
    ordered = hashed.withColumn(
        "ordered",
        F.when(
            F.size(F.array_distinct("windows")) < F.size("windows"),
            F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), (i + 1).alias("at")))),
        ),
    )
    # Of the sorted windows, those equal to a neighbour are found more than once.
    same = _neighbours("ordered", 1, lambda a, b: F.when(a["h"] == b["h"], F.array(a["at"], b["at"])))
    repeated = ordered.withColumn(
        "repeated", F.sort_array(F.array_distinct(F.flatten(F.filter(same, lambda pair: pair.isNotNull()))))
    )
    covered = F.aggregate(
        "repeated",
        F.struct(F.lit(0).alias("total"), F.lit(0).alias("end")),
        lambda so_far, at: F.struct(
            (so_far["total"] + at + WINDOW - F.greatest(so_far["end"], at)).alias("total"), (at + WINDOW).alias("end")
        ),
        lambda so_far: so_far["total"],
    )
    counts = repeated.select(
        "row",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.col("n_symbols").cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size("lines").alias("n_lines"),
        F.size(F.array_distinct("words")).alias("n_distinct_words"),
    )

    def share(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(F.col(part).cast("double"), F.col(whole)), F.lit(0.0))

    return counts.select(
        "row", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        share("word_chars", "n_words").alias("mean_word_length"),
        share("n_symbols", "n_words").alias("symbol_ratio"),
        share("n_dup_lines", "n_lines").alias("duplicate_line_ratio"),
        share("n_repeat_words", "n_words").alias("repeat_ratio"),
        share("n_distinct_words", "n_words").alias("distinct_ratio"),
    )


def base_failed() -> Column:
    """The fixed rule before the learned ones: under 20 words, or over 30 % of them in repeated runs."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


@dataclass(frozen=True)
class Condition:
    """``feature >= threshold``, or ``feature < threshold`` if not ``at_least``."""

    feature: str
    at_least: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.feature)
        return value >= self.threshold if self.at_least else value < self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.at_least else '<'} {self.threshold:g}"


Rule = tuple[Condition, ...]


def matches(rule: Rule) -> Column:
    """Whether all conditions of the rule hold; an empty rule holds for every row."""
    column = F.lit(True)
    for condition in rule:
        column = column & condition.column()
    return column


def keep(rules: list[Rule]) -> Column:
    """The decision list as one ordered conditional expression: false from the first rule that holds."""
    decision = None
    for rule in rules:
        decision = F.when(matches(rule), False) if decision is None else decision.when(matches(rule), False)
    return F.lit(True) if decision is None else decision.otherwise(True)


def _thresholds(rows: DataFrame, steps: int) -> dict[str, list[float]]:
    shares = [i / steps for i in range(1, steps)]
    found = rows.agg(*[F.percentile_approx(f, shares, 2000).alias(f) for f in FEATURES]).first()
    return {f: sorted(set(found[f] or ())) for f in FEATURES}


def _gain(bad: int, good: int, bad_before: int, good_before: int) -> float:
    if not bad:
        return -math.inf
    return bad * (math.log2(bad / (bad + good)) - math.log2(bad_before / (bad_before + good_before)))


def _best_condition(rows: DataFrame, thresholds: dict[str, list[float]]) -> tuple[Condition, int, int] | None:
    """The condition with the highest gain over ``rows``, and the bad and good rows it leaves."""
    cuts = F.create_map(*[x for f in FEATURES for x in (F.lit(f), F.array(*[F.lit(float(t)) for t in thresholds[f]]).cast("array<double>"))])
    values = F.explode(F.create_map(*[x for f in FEATURES for x in (F.lit(f), F.col(f).cast("double"))])).alias("feature", "value")
    counted = (
        rows.select("bad", values)
        .groupBy("feature", F.size(F.filter(cuts[F.col("feature")], lambda cut: cut <= F.col("value"))).alias("reached"))
        .agg(F.sum("bad").alias("bad"), F.count("*").alias("n"))
        .collect()  # a row for each feature and threshold
    )
    by_feature: dict[str, dict[int, tuple[int, int]]] = {f: {} for f in FEATURES}
    for row in counted:
        by_feature[row["feature"]][row["reached"]] = (row["bad"], row["n"] - row["bad"])
    best = None
    for feature, counts in by_feature.items():
        all_bad, all_good = (sum(x[i] for x in counts.values()) for i in (0, 1))
        if not all_bad:
            return None
        for k, threshold in enumerate(thresholds[feature], 1):
            above = tuple(sum(x[i] for reached, x in counts.items() if reached >= k) for i in (0, 1))
            for at_least, (bad, good) in ((True, above), (False, (all_bad - above[0], all_good - above[1]))):
                if good == all_good:
                    continue
                gain = _gain(bad, good, all_bad, all_good)
                if gain > 0 and (best is None or gain > best[0]):
                    best = gain, Condition(feature, at_least, float(threshold)), bad, good
    return best and best[1:]


def learn_rules(
    labelled: DataFrame, max_rules: int = 8, max_conditions: int = 4, steps: int = 40, least_precision: float = 0.8, least_rows: int = 3
) -> list[Rule]:
    """Rules that reject low-quality documents, learned by sequential covering.

    ``labelled`` has the statistics and ``quality`` (1 good, 0 bad; other rows are ignored).  A rule
    grows on two thirds of the rows and is cut back to the prefix of its conditions that does best on
    the others; learning ends with the first rule that covers fewer than ``least_rows`` bad rows
    or too many good ones.  Without rows of both kinds there are no rules.
    """
    rows = stage(
        labelled.where("quality in (0, 1)").select(
            *FEATURES, (1 - F.col("quality")).alias("bad"), (F.pmod(F.xxhash64(*FEATURES, F.lit("fold")), 3) == 0).alias("aside")
        ),
        "labelled-statistics",
    )
    thresholds = _thresholds(rows, steps)
    rules: list[Rule] = []
    while len(rules) < max_rules:
        left = rows.where(keep(rules))
        growing, rule = left.where("not aside"), ()
        while len(rule) < max_conditions and (found := _best_condition(growing.where(matches(rule)), thresholds)):
            rule = (*rule, found[0])
            if not found[2]:
                break
        if not rule:
            break
        prefixes = [rule[:n] for n in range(1, len(rule) + 1)]
        counts = left.agg(
            *[F.coalesce(F.sum(F.when(matches(p) & F.col("aside"), F.col("bad"))), F.lit(0)).alias(f"aside_bad{i}") for i, p in enumerate(prefixes)],
            *[F.count(F.when(matches(p) & F.col("aside"), 1)).alias(f"aside{i}") for i, p in enumerate(prefixes)],
            *[F.coalesce(F.sum(F.when(matches(p), F.col("bad"))), F.lit(0)).alias(f"bad{i}") for i, p in enumerate(prefixes)],
            *[F.count(F.when(matches(p), 1)).alias(f"all{i}") for i, p in enumerate(prefixes)],
        ).first()
        worth = [(2 * counts[f"aside_bad{i}"] - counts[f"aside{i}"]) / (counts[f"aside{i}"] + 1) for i in range(len(prefixes))]
        best = max(range(len(prefixes)), key=lambda i: (worth[i], -i))
        bad, covered = counts[f"bad{best}"], counts[f"all{best}"]
        if bad < least_rows or bad < least_precision * covered:
            break
        rules.append(prefixes[best])
    return rules


def labelled_statistics(statistics: DataFrame, labels: DataFrame, key: str = "doc_id") -> DataFrame:
    """Statistics (with the document's ``key``) beside its quality label; of several labels the lowest counts."""
    return statistics.join(labels.groupBy(key).agg(F.min("quality").alias("quality")), key)
