"""Finding benchmark text in a training corpus with a positional inverted index.

Of each run of benchmark words, the two terms that the corpus has least often decide where it can stand.  Only for these terms does the
index hold postings (term, document, position).  Less its place in the benchmark item, a posting says where the item would begin in the
document; where this is the same for both terms of a run, the lists intersect, and the run is compared with the text itself.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlens.staging import discard, stage

BROADCAST_BYTES = 32 << 20
"""Terms of the benchmark and their places are sent to every executor up to this size; beyond it they are shuffled."""
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    """Runs of letters, digits and non-ASCII characters; NULL has none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), _BETWEEN_WORDS), lambda word: word != "")


def _fold(text: Column) -> Column:
    """A-Z as a-z; other letters stay, as their small forms can depend on what follows."""
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def _small(table: DataFrame) -> DataFrame:
    """The stored ``table``, marked for broadcasting if its terms and numbers are known to be small enough."""
    size = table.agg(F.coalesce(F.sum(F.octet_length("term") + 40), F.lit(0))).first()[0]
    return F.broadcast(table) if size <= BROADCAST_BYTES else table


def benchmark_runs(items: DataFrame, key: str, text: str, length: int) -> DataFrame:
    """``item``, ``at`` (the first word's place), ``size`` and ``terms`` of every run of ``length`` words; a shorter item is one run."""
    words = items.where(F.col(key).isNotNull()).select(F.col(key).alias("item"), _words(F.col(text)).alias("words")).where(F.size("words") > 0).distinct()
    folded = words.select(F.xxhash64("item", "words").alias("version"), "item", F.transform("words", _fold).alias("words"))
    starts = F.explode(F.sequence(F.lit(0), F.greatest(F.size("words") - length, F.lit(0))))
    return folded.select("version", "item", "words", starts.alias("at")).select(
        "version", "item", "at", F.slice("words", F.col("at") + 1, length).alias("terms")
    ).withColumn("size", F.size("terms"))


def rarest_terms(runs: DataFrame, frequency: DataFrame) -> DataFrame:
    """Each run with the places in the item (``first``, ``second``) of its two rarest terms, and these terms; for runs of one word both are the same.

    Runs with a term that the corpus lacks can't occur and are left out.
    """
    terms = runs.select("version", "item", "at", "size", F.posexplode("terms").alias("place", "term")).join(frequency, "term", "left")
    n = F.coalesce("n", F.lit(0))
    ranked = F.array_sort(F.collect_list(F.struct(n.alias("n"), (F.col("at") + F.col("place")).alias("place"), "term")))
    leads = terms.groupBy("version", "item", "at", "size").agg(ranked.alias("ranked")).where(F.col("ranked")[0]["n"] > 0)
    first, second = F.col("ranked")[0], F.col("ranked")[F.least(F.size("ranked") - 1, F.lit(1))]
    return leads.select(
        "version", "item", "at", "size", first["place"].alias("first"), second["place"].alias("second"), F.array(first["term"], second["term"]).alias("leads")
    )


def find_contamination(
    documents: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text", length: int = 10, slack: int = 2
) -> DataFrame:
    """``key``, ``n_words``, ``hits`` and ``near_items`` of every document.

    ``hits`` are the exact occurrences of ``length`` consecutive item words (start, size, item; words are counted from 0, and
    A-Z equal a-z).  ``near_items`` are items of which two rare terms stand up to ``slack`` words off their distance.
    Documents without text, words or key have no hits.  Rows with one key are searched together and reported one by one.
    """
    runs = stage(benchmark_runs(items, item_key, item_text, length), "benchmark-runs")
    corpus = documents.select(F.col(key).alias("document"), F.col(text).alias("text"))
    positions = corpus.where("document is not null").select("document", F.posexplode(_words(_fold(F.col("text")))).alias("position", "term"))
    terms = stage(runs.select(F.explode("terms").alias("term")).distinct(), "benchmark-terms")
    frequency = stage(positions.join(_small(terms), "term").groupBy("term").agg(F.count("*").alias("n")), "term-frequencies")
    leads = stage(rarest_terms(runs, frequency), "rare-terms")
    places = leads.select("version", (F.col("size") == 1).alias("single"), F.explode(F.arrays_zip(F.array("first", "second").alias("place"), F.col("leads").alias("term"))).alias("lead"))
    places = stage(places.select("version", "single", "lead.*").distinct(), "rare-places")

    # The index, met by the benchmark's places: where each item would begin in a document, and which of its places agree on it.
    postings = positions.join(_small(places), "term").select("document", "version", "single", "place", (F.col("position") - F.col("place")).alias("begin"))
    met = postings.groupBy("document", "version", "single").agg(F.collect_set(F.struct("place", "begin")).alias("met"))
    met = stage(met.where((F.size("met") > 1) | F.col("single")).drop("single"), "postings")

    def begins(place: str) -> Column:
        return F.transform(F.filter("met", lambda m: m["place"] == F.col(place)), lambda m: m["begin"])

    tried = met.join(leads, "version").select("document", "item", "at", "size", "version", begins("first").alias("one"), begins("second").alias("other"))
    near = F.exists("one", lambda a: F.exists("other", lambda b: F.abs(a - b) <= slack))
    found = tried.where(near).select("document", "item", "at", "size", "version", F.array_intersect("one", "other").alias("begins"))
    phrases = runs.select("version", "at", F.xxhash64(F.array_join("terms", " ")).alias("phrase"))
    starts = F.filter(F.transform("begins", lambda b: b + F.col("at")), lambda start: start >= 0)
    exact = found.join(phrases, ["version", "at"]).select("document", "item", F.transform(starts, lambda start: F.struct(start.alias("start"), "size", "item", "phrase")).alias("exact"))
    candidates = exact.groupBy("document").agg(F.array_distinct(F.flatten(F.collect_list("exact"))).alias("exact"), F.collect_set("item").alias("near_items"))
    read = corpus.join(stage(candidates, "candidates").hint("merge"), "document", "left").select("document", _words(F.col("text")).alias("words"), "exact", "near_items")
    discard(met)
    same = F.filter("exact", lambda c: F.xxhash64(_fold(F.array_join(F.slice("words", c["start"] + 1, c["size"]), " "))) == c["phrase"])
    hits = F.transform(same, lambda c: F.struct(c["start"].alias("start"), c["size"].alias("size"), c["item"].alias("item")))
    return read.select(
        F.col("document").alias(key),
        F.size("words").cast("long").alias("n_words"),
        F.coalesce(F.array_sort(hits), F.array().cast("array<struct<start:int,size:int,item:bigint>>")).alias("hits"),
        F.coalesce("near_items", F.array().cast("array<bigint>")).alias("near_items"),
    )


def covered_words(hits: str) -> Column:
    """How many words lie inside the sorted ``hits``."""
    return F.aggregate(
        hits,
        F.struct(F.lit(0).alias("total"), F.lit(0).alias("end")),
        lambda so_far, hit: F.struct(
            (so_far["total"] + F.greatest(hit["start"] + hit["size"] - F.greatest(so_far["end"], hit["start"]), F.lit(0))).alias("total"),
            F.greatest(so_far["end"], hit["start"] + hit["size"]).alias("end"),
        ),
        lambda so_far: so_far["total"],
    ).cast("long")
