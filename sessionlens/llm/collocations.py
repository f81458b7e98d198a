"""Phrases whose words belong together, from exact counts of all runs of up to four words.

A word here is any run of characters but spaces and tabs; marks of punctuation and line ends cut a text into pieces that no phrase leaves.

Each block of texts first asks how common its words and word pairs are in the whole corpus.  Runs along common pairs then make up
the block's count automaton: an acyclic one, in which runs with the same first words share their states, each end weighted with
its count.  It is built in one go from the sorted runs.  Automata are united by ranges of
their prefixes, weights added.  Composing a phrase with the result gives the counts of its parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionlens.llm.exchange import answers_in_order, ask, pack_numbers, unpack_numbers
from sessionlens.llm.hashing import mix, text_blocks, words_of
from sessionlens.llm.repeats import changes, packed_by
from sessionlens.staging import discard, stage

LONGEST = 4
_WORDS_AT_ONCE = 600_000
_CUTS, _BETWEEN = np.zeros(256, bool), np.zeros(256, bool)
_CUTS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_BETWEEN[[0x20, 0x09]] = True
_BETWEEN |= _CUTS
_PAIR = np.uint64(0xD6E8FEB86659FD93)


def _strings(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> bytes:
    """The bytes from each start, one after the other."""
    return data[np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)].tobytes()


def pack_labels(labels: np.ndarray) -> bytes:
    """Each distinct label once, and short numbers in place of all of them."""
    distinct, numbers = np.unique(labels, return_inverse=True)
    return len(distinct).to_bytes(8, "little") + distinct.tobytes() + pack_numbers(numbers)


def unpack_labels(data: bytes) -> np.ndarray:
    count = int.from_bytes(data[:8], "little")
    return np.frombuffer(data, np.uint64, count, 8)[unpack_numbers(data[8 + 8 * count :])]


def read_words(documents: DataFrame, text: str, language: str) -> DataFrame:
    """Blocks of texts as numbers of their words, with what each word is: its label (a hash of language and word), text and language.

    0 stands between two pieces.  ``languages`` and ``words_in`` say how many words the block has in each language.
    """
    schema = "block long, tokens binary, labels binary, words binary, sizes binary, language_of binary, languages array<string>, words_in array<long>"

    def flush(number: int, held: list[tuple]) -> pa.RecordBatch:
        labels, starts, sizes, new, spoken = (np.concatenate(x) for x in list(zip(*held, strict=True))[:5])
        data = np.concatenate([h[5] for h in held])
        names = held[0][6]
        distinct, first, ids = np.unique(labels, return_index=True, return_inverse=True)
        tokens = np.zeros(len(ids) + new.sum(), np.int64)
        tokens[np.arange(len(ids)) + np.cumsum(new)] = ids + 1
        binaries = [pack_numbers(tokens), distinct.tobytes(), _strings(data, starts[first], sizes[first]), pack_numbers(sizes[first]), pack_numbers(spoken[first])]
        lists = [pa.array([list(names)], pa.list_(pa.string())), pa.array([np.bincount(spoken, minlength=len(names))], pa.list_(pa.int64()))]
        return pa.RecordBatch.from_arrays([pa.array([number]), *(pa.array([b], pa.binary()) for b in binaries), *lists], names=[f.split()[0] for f in schema.split(", ")])

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, names, held, count, length = TaskContext.get().partitionId() << 32, {}, [], 0, 0
        for batch in batches:
            spoken = np.array([names.setdefault(name, len(names)) for name in batch.column(1).to_pylist()], np.int64)
            seeds = batch.column(2).to_numpy().view(np.uint64)
            for block in text_blocks(batch.column(0)):
                words = words_of(block, fold_case=True, between=_BETWEEN)
                row = block.first_row + np.repeat(np.arange(block.rows), np.diff(words.offsets))
                cuts = np.cumsum(_CUTS[block.bytes])[words.starts] if len(row) else row
                lower = np.where((block.bytes >= 65) & (block.bytes <= 90), block.bytes + 32, block.bytes).astype(np.uint8)
                with np.errstate(over="ignore"):
                    labels = mix(words.hashes + seeds[row])
                held.append((labels, words.starts + length, words.ends - words.starts, changes(row, cuts), spoken[row], lower, names))
                count, length = count + len(row), length + len(lower)
                if count > _WORDS_AT_ONCE:
                    yield flush(number, held)
                    number, held, count, length = number + 1, [], 0, 0
        if count:
            yield flush(number, held)

    spoken = F.coalesce(F.col(language).cast("string"), F.lit("und"))
    return documents.select(text, spoken.alias("language"), F.xxhash64(spoken).alias("seed")).mapInArrow(compute, schema)


def _pairs(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where pairs of words stand, the distinct pairs, and which of these each one is."""
    at = np.flatnonzero((tokens[:-1] > 0) & (tokens[1:] > 0))
    keys = tokens[at].astype(np.int64)
    keys <<= 32
    keys += tokens[at + 1]
    distinct, which = np.unique(keys, return_inverse=True)
    return at, distinct, which


def _hashes(labels: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """One hash for each word and each pair of the block."""
    with np.errstate(over="ignore"):
        return np.concatenate([labels, mix(labels[(pairs >> 32) - 1] * _PAIR + labels[(pairs & 0xFFFFFFFF) - 1])])


def _questions(tokens: bytes, labels: bytes) -> tuple[np.ndarray, list[np.ndarray]]:
    """The low half of each hash is enough: two items of a bucket that share it only seem more common than they are."""
    tokens, labels = unpack_numbers(tokens), np.frombuffer(labels, np.uint64)
    _, pairs, which = _pairs(tokens)
    hashes = _hashes(labels, pairs)
    counts = np.concatenate([np.bincount(tokens, minlength=len(labels) + 1)[1:], np.bincount(which, minlength=len(pairs))])
    return hashes, [hashes.astype(np.uint32), counts.astype(np.uint32)]


def _are_common(least: int):
    def answer(sent: list[list[bytes]]) -> list[np.ndarray]:
        items = np.frombuffer(b"".join(sent[0]), np.uint32)
        _, place = np.unique(items, return_inverse=True)
        counts = np.bincount(place, np.frombuffer(b"".join(sent[1]), np.uint32))
        return np.split((counts >= least)[place], np.cumsum([len(p) // 4 for p in sent[0]])[:-1])

    return answer


def build_automaton(runs: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An acyclic automaton from rows of labels, 0 after a run's end: each sorted run adds arcs where it leaves the one before.

    Returns how many arcs each run shares with the one before, the labels of the added arcs, and the runs' weights.
    """
    order = np.lexsort(runs.T[::-1])
    runs, weights = runs[order], weights[order]
    new = np.logical_or.accumulate(np.concatenate([np.ones((min(len(runs), 1), LONGEST), bool), runs[1:] != runs[:-1]]), axis=1)
    first = np.flatnonzero(new[:, -1])
    return (~new[first]).sum(axis=1).astype(np.uint8), runs[first][new[first]], np.add.reduceat(weights, first) if len(first) else weights


def runs_of(shared: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """All runs that an automaton accepts, in order."""
    new = np.arange(LONGEST) >= shared[:, None]
    places = np.zeros(new.shape, np.int32)
    places[new] = np.arange(len(labels))
    return labels[np.maximum.accumulate(places, axis=0)] if len(labels) else labels.reshape(0, LONGEST)


def count_common_runs(blocks: DataFrame, least: int) -> DataFrame:
    """``labels`` and exact count ``n`` of all runs that occur ``least`` times or more; single words come with ``word`` and ``language``."""
    ranges = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    names = ["range", "shared", "labels", "weights", "words", "languages"]

    def rows(numbers: np.ndarray, columns: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(numbers.astype(np.int64)), *columns], names=names)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(len(batch))):
                tokens, labels = unpack_numbers(row["tokens"]), np.frombuffer(row["labels"], np.uint64)
                at, pairs, which = _pairs(tokens)
                common = answers_in_order(_hashes(labels, pairs), row["answers"], row["buckets"], bool)
                kept = np.flatnonzero(common[: len(labels)])
                ends = np.cumsum(unpack_numbers(row["sizes"]), dtype=np.int64)
                words = [row["words"][a:b].decode() for a, b in zip(np.append(0, ends)[kept], ends[kept], strict=True)]
                languages = np.array(row["languages"], object)[unpack_numbers(row["language_of"])[kept]]
                bucket = (labels[kept] >> np.uint64(33)).astype(np.int64) % ranges
                order = np.argsort(bucket, kind="stable")
                numbers, packed = packed_by(bucket, [labels[kept], np.bincount(tokens, minlength=len(labels) + 1)[1:][kept]])
                bounds = pa.array(np.append(np.flatnonzero(changes(bucket[order])), len(order)).astype(np.int32) if len(order) else np.zeros(1, np.int32))
                texts = [pa.ListArray.from_arrays(bounds, pa.array(list(x), pa.string()).take(pa.array(order))) for x in (words, languages)]
                yield rows(numbers, [pa.nulls(len(numbers), pa.binary()), *packed, *texts])

                follows = np.zeros(len(tokens) + LONGEST, bool)
                follows[at] = common[len(labels) :][which]
                starts = np.flatnonzero(follows)
                reach = np.logical_and.accumulate([follows[starts + i] for i in range(LONGEST - 1)])
                tokens = np.append(tokens, np.zeros(LONGEST, np.uint32))
                runs = np.stack([tokens[starts], *(np.where(reach[i], tokens[starts + i + 1], 0) for i in range(LONGEST - 1))], axis=1)
                shared, arcs, weights = build_automaton(runs, np.ones(len(runs), np.int64))
                runs = runs_of(shared, arcs)
                prefix = _hashes(labels, (runs[:, 0].astype(np.int64) << 32) + runs[:, 1])[len(labels) :]
                runs = np.append(np.uint64(0), labels)[runs]
                span = (prefix >> np.uint64(33)).astype(np.int64) % ranges
                for number in np.unique(span):
                    mine = span == number
                    shared, arcs, counts = build_automaton(runs[mine], weights[mine])
                    packed = [shared.tobytes(), pack_labels(arcs), counts.tobytes()]
                    yield rows(np.array([number]), [*(pa.array([p], pa.binary()) for p in packed), *[pa.nulls(1, pa.list_(pa.string()))] * 2])

    def unite(group: pa.Table) -> pa.Table:
        words, automata = [], []
        for row in group.to_pylist():
            weights = np.frombuffer(row["weights"], np.int64)
            if row["shared"] is None:
                words.append((np.frombuffer(row["labels"], np.uint64), weights, row["words"], row["languages"]))
            else:
                automata.append((runs_of(np.frombuffer(row["shared"], np.uint8), unpack_labels(row["labels"])), weights))
        tables = []
        if words:
            labels, weights = (np.concatenate([w[i] for w in words]) for i in range(2))
            texts = [pa.chunked_array([pa.array(w[i], pa.string()) for w in words]) for i in (2, 3)]
            distinct, first, place = np.unique(labels, return_index=True, return_inverse=True)
            counts = np.bincount(place, weights).astype(np.int64)
            kept = np.flatnonzero(counts >= least)
            tables.append([distinct[kept][:, None], counts[kept], *(t.take(pa.array(first[kept])) for t in texts)])
        if automata:
            shared, arcs, weights = build_automaton(*(np.concatenate(x) for x in zip(*automata, strict=True)))
            runs = runs_of(shared, arcs)
            for size in range(2, LONGEST + 1):  # a prefix weighs as much as all runs through it
                first = np.flatnonzero(shared < size)
                counts = np.add.reduceat(weights, first)
                kept = np.flatnonzero((counts >= least) & (runs[first, size - 1] > 0))
                tables.append([runs[first[kept], :size], counts[kept], *[pa.nulls(len(kept), pa.string())] * 2])
        parts = [pa.table([pa.array(list(r.astype(np.uint64).view(np.int64)), pa.list_(pa.int64())), pa.array(n), w, spoken], names=["labels", "n", "word", "language"]) for r, n, w, spoken in tables]
        return pa.concat_tables(parts)

    asked = ask(blocks, ["tokens", "labels"], _questions, _are_common(least))
    built = asked.mapInArrow(build, "range long, shared binary, labels binary, weights binary, words array<string>, languages array<string>")
    return built.groupBy("range").applyInArrow(unite, "labels array<long>, n long, word string, language string")


def with_weakest_cuts(phrases: DataFrame) -> DataFrame:
    """Phrases of two words or more (``labels``, count ``a``) with the cut that holds them together least: ``score``, ``l`` and ``r``.

    Cut after its first k words, a phrase scores 2,000,000 a / (l + r), rounded down, with the counts l and r of its parts.
    """
    size = F.size("labels")
    long = phrases.where(size > 1).select("labels", F.col("n").alias("a"))
    cuts = long.select("labels", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    parts = cuts.select("labels", "a", "k", F.posexplode(F.array(F.slice("labels", 1, F.col("k")), F.slice("labels", F.col("k") + 1, size))).alias("side", "part"))
    counted = parts.join(phrases.select(F.col("labels").alias("part"), "n"), "part")
    both = counted.groupBy("labels", "a", "k").agg(F.max(F.when(F.col("side") == 0, F.col("n"))).alias("l"), F.max(F.when(F.col("side") == 1, F.col("n"))).alias("r"))
    score = F.expr("(cast(a as decimal(20, 0)) * 2000000) div (cast(l as decimal(20, 0)) + r)")
    return both.groupBy("labels", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")).select("labels", "a", "cut.score", "cut.l", "cut.r")


def without_parts(scored: DataFrame) -> DataFrame:
    """Phrases that are not a part of a longer one with at least 80 % of their count."""
    size = F.size("labels")
    slices = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(F.sequence(F.lit(1), size - n + 1), lambda at: F.slice("labels", at, n))))
    longest = scored.where(size > 2).select("a", F.explode(slices).alias("labels")).groupBy("labels").agg(F.max("a").alias("longer"))
    whole = F.col("longer").isNull() | (F.col("longer").cast("decimal(20,0)") * 100 < F.col("a").cast("decimal(20,0)") * 80)
    return scored.join(longest, "labels", "left").where(whole).drop("longer")


def collocations(documents: DataFrame, text: str = "text", language: str = "lang", least: int = 30, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to four words in each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    ``a`` counts the phrase, at least ``least`` times, ``l`` and ``r`` the parts at its weakest cut, ``n`` all words of the language.  A-Z equal a-z.
    Ranks go by score, then ``a``, then the phrase.  NULL texts are empty, and a NULL language is ``und``.  Repeated rows all count.
    """
    blocks = stage(read_words(documents, text, language), "words")
    totals = blocks.select(F.explode(F.arrays_zip("languages", "words_in")).alias("x")).groupBy(F.col("x.languages").alias("lang")).agg(F.sum("x.words_in").alias("total"))
    totals = stage(totals, "words-by-language")
    phrases = stage(count_common_runs(blocks, least), "phrases")
    discard(blocks)
    words = phrases.where("word is not null").select(F.col("labels")[0].alias("label"), "word", "language")
    spoken = words.select("label", F.col("language").alias("lang"))
    scored = without_parts(with_weakest_cuts(phrases)).withColumn("label", F.col("labels")[0]).join(spoken, "label")
    by_score = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    leading = scored.withColumn("place", F.rank().over(by_score)).where(F.col("place") <= top).drop("place", "label")
    spelled = leading.select("*", F.posexplode("labels").alias("at", "label")).join(words.select("label", "word"), "label")
    in_order = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ")
    named = spelled.groupBy("lang", "labels", "a", "l", "r", "score").agg(in_order.alias("phrase"))
    ranks = F.row_number().over(by_score.orderBy(F.desc("score"), F.desc("a"), "phrase")).cast("long")
    ranked = named.withColumn("rank", ranks).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
