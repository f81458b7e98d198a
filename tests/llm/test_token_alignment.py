"""Alignment of two tokenizers against plain loops over all tokens."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from sessionlens.llm import token_alignment
from tests.llm.corpora import SCHEMA, corpus


def test_gallop_finds_what_a_full_search_finds():
    rng = np.random.default_rng(1)
    values = np.unique(rng.integers(0, 5000, 900))
    keys = rng.integers(-5, 5010, 3000)
    for guess in (np.zeros(3000, int), np.full(3000, len(values)), rng.integers(0, len(values) + 1, 3000)):
        assert (token_alignment.gallop(values, keys, guess) == np.searchsorted(values, keys)).all()


def _groups(a: list[tuple[int, int]], b: list[tuple[int, int]]) -> list[tuple[list[int], list[int]]]:
    """Groups of token ids between common ends, from (id, end) of both sides."""
    shared = sorted({end for _, end in a} & {end for _, end in b})
    return [tuple([i for i, end in side if low < end <= high] for side in (a, b)) for low, high in zip([0, *shared], shared, strict=False)]


def test_counts_and_groups(spark):
    folder = os.environ["TOKENIZER_DIR"]
    paths = f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"
    odd = ["<|endoftext|> and <s> </s>", "日本語 １２ é  x▁y", "\t\ttabs\n\n  many   spaces ", "zero\0byte", "Zk8vQ2mX9rT4bL7wYp3NdJ6h" * 40, "😀😀 façade", "<0x41>"]
    rows = [*corpus(), *((1000 + i, text, None, None, None) for i, text in enumerate(odd)), (None, "no key", 1.0, "", "")]
    documents = spark.createDataFrame(rows, SCHEMA).repartition(4)
    plain = Tokenizer.from_file(paths[0])
    plain.encode_special_tokens = True
    sides = token_alignment.byte_level(paths[0]), token_alignment.sentence_piece(paths[1])
    expected, holders = {}, Counter()
    for key, text, *_ in rows:
        assert sides[0][0]([text or ""]) == [plain.encode(f" {text or ''}", add_special_tokens=False).ids]
        tokens = []
        for encode, vocabulary in sides:
            (ids,) = encode([text or ""])
            tokens.append([(i, int(end)) for i, end in zip(ids, np.cumsum(vocabulary.lengths[ids]), strict=True)])
            if not text or vocabulary.joined(np.array(ids, int)).tobytes() != f" {text}".encode():
                tokens = [[], []]
                break
        groups = _groups(*tokens)
        links = Counter((a, b) for own, other in groups for a in own for b in other)
        holders.update(links.keys())
        expected[key] = len(tokens[0]), len(tokens[1]), groups, links
    highest = defaultdict(int)
    for (a, _), n in holders.items():
        highest[a] = max(highest[a], n)
    blocks = token_alignment.align(documents, *paths).checkpoint()
    found = token_alignment.with_link_counts(blocks).collect()
    assert len(found) == len(rows)
    for row in found:
        n_a, n_b, groups, links = expected[row.doc_id]
        assert row.groups == ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        assert (row.n_a, row.n_b, row.n_groups, row.n_links) == (n_a, n_b, len(groups), sum(links.values()))
        assert row.n_best == sum(n for pair, n in links.items() if holders[pair] == highest[pair[0]])
        assert row.count_sum == sum(n * holders[pair] for pair, n in links.items())
    assert sum(row.n_a > 0 for row in found) > len(rows) // 2
    assert token_alignment.with_link_counts(token_alignment.align(documents.limit(0), *paths).checkpoint()).count() == 0
