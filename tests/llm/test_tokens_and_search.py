"""Token files, packing, SentencePiece, search and near duplicates against brute force."""

from __future__ import annotations

import math
import os
import random
import zlib

import numpy as np
import pytest
import sentencepiece
import xxhash
from tokenizers import Tokenizer

from cinepulse.llm import nearest, packing, sentencepieces, simhash, token_files
from cinepulse.llm.tokenizing import WordTokens, tokenizer_file

ODD_TEXTS = ["", " ", "  two  spaces \n\t x", "Ünï é́ ΣΑΣ İstanbul", "a\x1cb", "日本語　です", "<|endoftext|> don't", "x" * 300]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    syllables = "the re on an ti er nd st ing he".split()
    texts = [" ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(rng.randint(1, 900))) for _ in range(80)]
    rows = [(i, t) for i, t in enumerate([*texts, *ODD_TEXTS, None, texts[0], texts[0] + " end"])]
    return spark.createDataFrame([*rows, (5, texts[5]), (None, "no id")], "doc_id long, text string")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_tokens_equal_the_tokenizer(docs, name):
    own, whole = WordTokens(tokenizer_file(name)), Tokenizer.from_file(tokenizer_file(name))
    for row in docs.where("text is not null").collect():
        assert np.frombuffer(own.encode(row["text"]), "<u4").tolist() == whole.encode(row["text"], add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_tokens_of_random_characters(name):
    rng = random.Random(2)
    characters = [*map(chr, range(256)), *"  \n\n'''stmdrevl" * 9]
    own, whole = WordTokens(tokenizer_file(name)), Tokenizer.from_file(tokenizer_file(name))
    texts = ["".join(rng.choices(characters, k=rng.randint(1, 50))) for _ in range(3000)]
    texts += [a + wide + b for a, b, wide in zip(texts, texts[1:], "中　é٣" * 100)]
    for text in texts:
        assert np.frombuffer(own.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_names_of_added_tokens_become_their_ids(name):
    own, whole = WordTokens(tokenizer_file(name)), Tokenizer.from_file(tokenizer_file(name))
    rng = random.Random(3)
    # made-up texts that spell out the tokenizer's own marks
    pieces = ["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "<|endof", "text|>", " ", "  \n", "it's", " é", "中", "."]
    for text in ["<|endoftext|>", *("".join(rng.choices(pieces, k=rng.randint(1, 12))) for _ in range(500))]:
        assert np.frombuffer(own.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_token_files_read_back_in_order(spark, docs, tmp_path):
    token_files.write_token_files(docs, f"{tmp_path}/tokens", tokenizer_file("byte_bpe_50k.json"))
    rows = token_files.read_token_files(spark, f"{tmp_path}/tokens").orderBy("start").collect()
    ids = [r["doc_id"] for r in rows]
    assert ids == sorted(ids, key=lambda i: -1 if i is None else i) and len(ids) == docs.count()
    assert [r["start"] for r in rows] == np.cumsum([0, *(r["n_tokens"] for r in rows)])[:-1].tolist()
    assert all(r["ids"][-1] == token_files.END_ID and len(r["ids"]) == r["n_tokens"] for r in rows)
    digests = token_files.ids_checksum(token_files.read_token_files(spark, f"{tmp_path}/tokens")).orderBy("start").collect()
    assert [d["ids_crc32"] for d in digests] == [zlib.crc32(np.array(r["ids"], "<u4").tobytes()) for r in rows]


def test_packing_is_gapless_and_tight(docs):
    rows = packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json")).collect()
    used: dict[int, list] = {}
    for r in rows:
        assert len(r["ids"]) == r["length"] <= packing.CAPACITY
        used.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in used.values():
        ends = [0, *np.cumsum([length for _, length in sorted(parts)]).tolist()]
        assert [offset for offset, _ in sorted(parts)] == ends[:-1] and ends[-1] <= packing.CAPACITY
    assert len(used) <= -(-sum(r["length"] for r in rows) // packing.CAPACITY) + 1
    assert {r["doc_id"] for r in rows if r["piece"] == 0} == {r["doc_id"] for r in docs.collect()}


def test_full_sequences_close_first():
    sequences = packing.OpenSequences(10, 2)
    assert [sequences.place(n) for n in (7, 5, 4, 3, 5)] == [(0, 0), (1, 0), (1, 5), (0, 7), (2, 0)]
    crowded = packing.OpenSequences(10, 1)
    assert [crowded.place(n) for n in (6, 5, 4)] == [(0, 0), (1, 0), (1, 5)]


def test_chunked_sentencepiece_equals_the_library(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], sentencepieces.MODEL)
    whole = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = sentencepieces.encode_documents(docs.where("doc_id is not null").distinct(), path, 64).collect()
    assert all(r["exact"] for r in rows)
    for doc in docs.where("doc_id is not null").distinct().collect():
        ids = sum((r["ids"] for r in sorted(rows, key=lambda r: r["chunk"]) if r["doc_id"] == doc["doc_id"]), [])
        assert ids == whole.encode(doc["text"] or "")


@pytest.mark.parametrize("chunk_chars", [64, sentencepieces.CHUNK_CHARS])
def test_stored_pieces_turn_back_into_their_texts(spark, docs, tmp_path, chunk_chars):
    path = os.path.join(os.environ["TOKENIZER_DIR"], sentencepieces.MODEL)
    texts = docs.where("doc_id is not null").distinct()
    sentencepieces.encode_documents(texts, path, chunk_chars).write.parquet(f"{tmp_path}/pieces")
    rows = sentencepieces.decode_documents(spark.read.parquet(f"{tmp_path}/pieces"), path).collect()
    parts: dict[int, list] = {}
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["chunk"])):
        parts.setdefault(r["doc_id"], []).append(r["text"])
    assert {i: "".join(p) for i, p in parts.items()} == {
        d["doc_id"]: (d["text"] or "").replace(sentencepieces.SPACE, " ") for d in texts.collect()}
    no_ids = spark.createDataFrame([(1, 0, None), (2, 1, [])], "doc_id long, chunk int, ids array<int>")
    assert [r["text"] for r in sentencepieces.decode_documents(no_ids, path).collect()] == ["", ""]
    assert sentencepieces.decode_documents(no_ids.limit(0), path).isEmpty()


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(3)
    near = lambda x, bits: x ^ sum(1 << b for b in rng.sample(range(64), bits))
    centres = [rng.getrandbits(64) for _ in range(60)]
    prints = list({*centres, *(near(c, k) for c in centres[:40] for k in (1, 2, 3, 4, 5)), 0, *(near(7, 2) for _ in range(90))})
    table = spark.createDataFrame([(int(np.uint64(p).view(np.int64)),) for p in prints], "fingerprint long")
    got = {r["fingerprint"]: r["root"] for r in simhash.group_fingerprints(table).collect()}
    parent = list(range(len(prints)))

    def find(i: int) -> int:
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= simhash.MAX_BITS:
                parent[find(i)] = find(j)
    roots = [got[int(np.uint64(p).view(np.int64))] for p in prints]
    for i in range(len(prints)):
        for j in range(i):
            assert (find(i) == find(j)) == (roots[i] == roots[j])


def test_crowded_cells_are_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CROWDED_CELL", 3)
    test_near_duplicates_equal_all_pairs(spark)


def test_one_copy_of_each_document_stays(docs):
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert ids.count(5) == 1 and 0 in ids and 89 not in ids  # 89 repeats text 0
    assert simhash.fingerprint("A b") == xxhash.xxh64_intdigest(b"a b", 42) and simhash.fingerprint(" ") == 0


def test_neighbours_reach_the_promised_recall(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(1500, 16))
    vectors[1::50] = vectors[0]  # thirty copies of one vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    bad = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] * 16), (2004, [float("inf")] * 16)]
    usable = nearest.usable_vectors(spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>"))
    assert usable.count() == 1500
    got = nearest.nearest_neighbours(usable, usable.where("vec_id % 100 = 0"), 10).collect()
    hits = 0
    for query in range(0, 1500, 100):
        distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        best = [i for i in np.lexsort((np.arange(1500), distance)) if i != query][:10]
        found = [r["vec_id"] for r in sorted(got, key=lambda r: r["rank"]) if r["query_id"] == query]
        assert len(found) == 10
        hits += len({*best} & {*found})
        if query == 0:
            assert found == best == list(range(1, 500, 50))
    assert hits >= 0.9 * 150
