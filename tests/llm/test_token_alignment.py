"""Token alignment against the tokenizers' own encoding and a plain count of all links."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from cinepulse.llm import token_alignment
from cinepulse.llm.token_alignment import (BYTE_TOKENIZER, PIECE_MODEL, align_documents, count_links, linked_pairs,
                                           pair_counts, shared_ends)
from cinepulse.llm.tokenizing import token_bytes, tokenizer_file

#: Made-up texts that spell out tokens, mix scripts and repeat characters.
ODD_TEXTS = ["", " ", "  two  spaces \n\t x", "Ünï é́ ΣΑΣ İstanbul", "a\x1cb\x00", "日本語　です 🙂🙂", "<|endoftext|> </s> <0x41> don't",
             "x" * 300, " " * 500 + "=" * 700, "a ▁ b", "\r\n\r\n", "ab" * 40_000]


def test_shared_ends_equal_an_intersection():
    rng = np.random.default_rng(1)
    for size in (1, 2, 5, 40, 3000):
        first, second = (np.append(np.unique(rng.integers(0, 2 * size, size)), 2 * size) for _ in range(2))
        first, second = np.append(0, first[first > 0]), np.append(0, second[second > 0])
        a, b = shared_ends(first, second, ([0], [0]), ([len(first) - 1], [len(second) - 1]))
        shared = np.intersect1d(first, second)[1:]
        assert first[a].tolist() == second[b].tolist() == shared.tolist()


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    syllables = "the re on an ti er nd st ing he é ü .".split()
    texts = [" ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(rng.randint(1, 300))) for _ in range(50)]
    rows = [(i, t, "x", 1) for i, t in enumerate([*texts, *ODD_TEXTS, None, texts[0]])]
    return spark.createDataFrame([*rows, (None, texts[1], "x", 1)], "doc_id long, text string, pairs string, row int").repartition(3)


def plain_groups(text: str | None, byte_tokenizer: Tokenizer, pieces: sentencepiece.SentencePieceProcessor, spelled: list[bytes]):
    """The groups of a text by comparing the sets of all token ends."""
    a = byte_tokenizer.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
    b = pieces.encode(text) if text else []
    sides = [[(i, spelled[i]) for i in a],
             [(i, bytes([int(p[3:-1], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode())
              for i, p in zip(b, map(pieces.id_to_piece, b))]]
    if not text or any(b"".join(raw for _, raw in side) != b" " + text.encode() for side in sides):
        return []
    ends = [np.cumsum([len(raw) for _, raw in side]) for side in sides]
    cuts = np.intersect1d(*ends)
    return [[[i for (i, _), e in zip(side, own) if low < e <= high] for side, own in zip(sides, ends)]
            for low, high in zip([0, *cuts], cuts)] if len(cuts) < 3000 else None


def test_links_counted_by_distinct_ids_are_the_same(monkeypatch):
    own = token_alignment.vocabularies(tokenizer_file(BYTE_TOKENIZER), os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    found = token_alignment.Alignment.of(own, ODD_TEXTS)
    one_by_one = found.links()
    monkeypatch.setattr(token_alignment, "MANY_LINKS", 3)
    assert all(np.array_equal(a, b) for a, b in zip(one_by_one, found.links()))


@pytest.mark.parametrize("known_pairs", [10 ** 6, 50])
def test_links_equal_a_plain_count(docs, known_pairs):
    tokenizer, model = tokenizer_file(BYTE_TOKENIZER), os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    whole, pieces = Tokenizer.from_file(tokenizer), sentencepiece.SentencePieceProcessor(model_file=model)
    whole.encode_special_tokens = True
    spelled = token_bytes(tokenizer)
    small = docs.where("text IS NULL OR length(text) < 10000")
    linked = linked_pairs(small, tokenizer, model).cache()
    found = sorted(tuple(r) for r in count_links(linked, pair_counts(linked, pieces.get_piece_size()), known_pairs)
                   .selectExpr("coalesce(doc_id, -1)", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256").collect())

    groups = [(r["doc_id"], plain_groups(r["text"], whole, pieces, spelled)) for r in small.collect()]
    links = [Counter((a, b) for g in own for a in g[0] for b in g[1]) for _, own in groups]
    counts = Counter(pair for own in links for pair in own)
    most: dict = {}
    for (a, _), n in counts.items():
        most[a] = max(most.get(a, 0), n)
    expected = []
    for (doc_id, own), linked_ids in zip(groups, links):
        written = ";".join("|".join(",".join(map(str, side)) for side in g) for g in own)
        expected.append((-1 if doc_id is None else doc_id, sum(len(g[0]) for g in own), sum(len(g[1]) for g in own), len(own),
                         linked_ids.total(), sum(n for p, n in linked_ids.items() if counts[p] == most[p[0]]),
                         sum(n * counts[p] for p, n in linked_ids.items()), hashlib.sha256(written.encode()).hexdigest() if own else ""))
    assert found == sorted(expected)


def test_aligned_documents_hold_all_tokens(docs):
    tokenizer, model = tokenizer_file(BYTE_TOKENIZER), os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    spelled = token_bytes(tokenizer)
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    for row in align_documents(docs, tokenizer, model).collect():
        text = texts[row["doc_id"]]
        assert b"".join(spelled[i] for i in row["a_ids"]) == (b" " + text.encode() if text and "▁" not in text else b"")
        assert sum(row["a_sizes"]) == len(row["a_ids"]) and sum(row["b_sizes"]) == len(row["b_ids"])
        assert len(row["a_sizes"]) == len(row["b_sizes"]) and all(row["a_sizes"]) and all(row["b_sizes"])


def test_empty_table(docs):
    tokenizer, model = tokenizer_file(BYTE_TOKENIZER), os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    linked = linked_pairs(docs.limit(0), tokenizer, model)
    assert not count_links(linked, pair_counts(linked, 32_000)).collect()
