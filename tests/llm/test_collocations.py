"""Phrase counts, scores and ranks against plain counting of all runs."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np

from sessionlens.llm import collocations
from tests.llm.corpora import corpus, fold


def _expected(rows, least, top):
    totals, counts = Counter(), defaultdict(Counter)
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", fold(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i : i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    found = []
    for lang, own in counts.items():
        common = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        hidden = {p[i : i + n] for p, b in common.items() for n in range(2, len(p)) for i in range(len(p) - n + 1) if 100 * b >= 80 * own[p[i : i + n]]}
        scored = []
        for p, a in common.items():
            if p not in hidden:
                score, _, left, right = min((2_000_000 * a // (own[p[:k]] + own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        found += [(lang, rank, p.decode(), -a, left, right, totals[lang], -s) for rank, (s, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return found


def test_equals_plain_counting(spark, monkeypatch):
    rows = [(text, ("en", "de", None, "und")[i % 4]) for i, (_, text, *_) in enumerate(corpus(size=150))]
    rows += [("Ab cd, ab CD; ab\tcd ab.cd AB cd ef gh ij", "en"), ("no end\x0bno end  no end", "de"), ("", "fr"), (None, None), ("a a a a a a a", "a\tb")]
    documents = spark.createDataFrame([(*row, 1, "x") for row in rows * 2], "text string, lang string, n int, labels string").repartition(3)
    for at_once in (2_000_000, 500):
        monkeypatch.setattr(collocations, "_WORDS_AT_ONCE", at_once)
        for top in (2000, 7):
            found = [tuple(r) for r in collocations.collocations(documents, least=6, top=top).collect()]
            assert sorted(found) == sorted(_expected(rows * 2, 6, top))
            assert len(found) > 20
    assert collocations.collocations(documents.limit(0)).count() == 0


def test_automaton_accepts_its_runs():
    rng = np.random.default_rng(2)
    runs = rng.integers(0, 4, (500, 4))
    runs[np.logical_or.accumulate(runs == 0, axis=1)] = 0
    shared, arcs, weights = collocations.build_automaton(runs, np.ones(500, int))
    counts = Counter(map(tuple, runs.tolist()))
    assert dict(zip(map(tuple, collocations.runs_of(shared, arcs).tolist()), weights.tolist(), strict=True)) == counts
    assert len(arcs) < 4 * len(counts)


def test_repeated_labels_take_few_bytes():
    rng = np.random.default_rng(3)
    labels = rng.integers(0, 1 << 63, 500, np.uint64)[rng.integers(0, 500, 20_000)]
    packed = collocations.pack_labels(labels)
    assert len(packed) < 2 * len(labels)
    assert collocations.unpack_labels(packed).tolist() == labels.tolist()
    assert len(collocations.unpack_labels(collocations.pack_labels(labels[:0]))) == 0
