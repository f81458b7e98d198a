"""Similar documents, repeated passages and repeated bytes against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from sessionlens.llm.repeated_bytes import equal_to_previous, suffix_order, without_repeated_bytes
from sessionlens.llm.repeated_passages import without_repeated_passages
from sessionlens.llm.similar_documents import similar_groups
from tests.llm.corpora import SCHEMA, corpus, fold, words


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(corpus(), SCHEMA).repartition(5)


def test_suffix_order_and_common_prefixes():
    rng = np.random.default_rng(3)
    for letters in (1, 2, 250):
        for size in (1, 7, 90, 400):
            text = rng.integers(0, letters, size).astype(np.uint8)
            text = np.concatenate([text, text[: size // 2]])
            order = suffix_order(text, 16)
            starts = [text[i : i + 16].tobytes().ljust(16, b"\0") for i in order]
            assert sorted(order) == list(range(len(text)))
            assert starts == sorted(starts)
            assert equal_to_previous(text, order, 16)[1:].tolist() == [a == b for a, b in zip(starts, starts[1:], strict=False)]


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_similar_groups(documents, size, percent):
    sets = {}
    for key, text, *_ in corpus():
        found = words(fold(text))
        sets[key] = {tuple(found[i : i + size]) for i in range(max(len(found) - size + 1, 1))} if found else set()
    group = {key: key for key in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
    found = {row.doc_id: (row.n_shingles, row.component_id) for row in similar_groups(documents, size=size, percent=percent).collect()}
    assert found == {key: (len(sets[key]), group[key]) for key in sets}
    assert len(set(group.values())) < len(group)


def test_repeated_passages(documents):
    texts = {key: words(text) for key, text, *_ in corpus()}
    first = {}
    for key in sorted(texts):
        for i in range(len(texts[key]) - 12):
            first.setdefault(tuple(texts[key][i : i + 13]), key)
    expected = {}
    for key, text in texts.items():
        gone = {j for i in range(len(text) - 12) if first[tuple(text[i : i + 13])] < key for j in range(i, i + 13)}
        expected[key] = len(text), len(gone), " ".join(w for i, w in enumerate(text) if i not in gone)
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in without_repeated_passages(documents).collect()} == expected
    assert any(removed for _, removed, _ in expected.values())


def test_repeated_bytes(documents):
    seen, expected = set(), {}
    for key, text, *_ in sorted(corpus(), key=lambda row: row[0]):
        data, gone = (text or "").encode(), set()
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone.update(range(i, i + 100))
            seen.add(data[i : i + 100])
        spans = sum(i - 1 not in gone for i in gone)
        expected[key] = len(data), len(gone), spans, bytes(b for i, b in enumerate(data) if i not in gone)
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in without_repeated_bytes(documents).collect()} == expected


def test_rows_delivered_twice_keep_their_bytes(documents):
    once = {r.doc_id: r for r in without_repeated_bytes(documents).collect()}
    for twice in (documents.union(documents), documents.union(documents).coalesce(1)):
        found = without_repeated_bytes(twice).collect()
        assert len(found) == 2 * len(once)
        assert all(row == once[row.doc_id] for row in found)


@pytest.mark.parametrize("remove", [without_repeated_passages, without_repeated_bytes])
def test_texts_that_share_an_id_are_told_apart(spark, remove):
    a, b = (" ".join(f"{letter}{i}" for i in range(60)) for letter in "ab")
    rows = spark.createDataFrame([(1, a), (2, a), (2, b), (2, b), (None, a)], "doc_id long, text string")
    found = remove(rows).collect()
    kept = [(r.doc_id, r.kept.decode() if isinstance(r.kept, (bytes, bytearray)) else r.kept) for r in found]
    assert sorted(kept, key=str) == sorted([(1, a), (2, ""), (2, b), (2, b), (None, a)], key=str)


def test_no_documents(documents):
    nothing = documents.limit(0)
    assert similar_groups(nothing).count() == without_repeated_passages(nothing).count() == without_repeated_bytes(nothing).count() == 0
