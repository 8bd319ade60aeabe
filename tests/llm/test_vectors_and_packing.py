"""Neighbour search and packing against brute force, on small made-up tables."""

import os
import zlib
from collections import Counter

import numpy as np
import pytest

from tideline.llm import neighbours, packing

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def test_nearest_vectors(spark):
    random = np.random.default_rng(4)
    vectors = random.normal(size=(900, 12)) * random.uniform(0.5, 2, (900, 1))
    vectors[100:400] = vectors[100]  # a third of the rows are copies
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(1000, None, "x"), (1020, [0.0] * 12, "x"), (1040, [float("nan")] * 12, "x"), (1060, [], "x"), (1080, [1.0, None], "x"),
           (None, [1.0] * 12, "x"), (1100, [float("inf")] * 12, "x"), (0, vectors[0].tolist(), "x"), (1120, [1.0, 2.0], "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, score string")
    got = {}
    for r in neighbours.nearest_of_every(table).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(got) == set(range(0, 900, 20))
    hits = 0
    for query, found in got.items():
        score = vectors @ vectors[query]
        best = [i for i in np.lexsort((np.arange(900), -score)) if i != query][:20]
        hits += len({i for i, _ in found} & set(best))
        assert len(found) == 20 and found == sorted(found, key=lambda x: (-x[1], x[0]))
        assert all(s == pytest.approx(score[i]) for i, s in found)
    assert hits >= 0.95 * 20 * len(got)
    assert neighbours.nearest_of_every(table.limit(0)).count() == 0
    assert [r.vec_id for r in neighbours.nearest_of_every(table.where("vec_id in (20, 21)")).collect()] == [21]


def test_chi_square():
    draws = (np.random.default_rng(5).normal(size=(200_000, 6)) ** 2).sum(axis=1)
    for x in (1.0, 5.0, 12.0):
        assert neighbours.chi_square_below(np.array(x), 6) == pytest.approx((draws < x).mean(), abs=0.005)


def test_plan_places_every_piece():
    random = np.random.default_rng(6)
    for highest, n in ((2048, 0), (2048, 1), (2048, 3000), (300, 2000), (1100, 5000)):
        counts = dict(Counter(random.integers(1, highest + 1, n).tolist()))
        runs = packing.plan(counts, groups=300)
        placed = Counter()
        for many, lengths in runs:
            assert sum(lengths) <= 2048 and many > 0
            for length in lengths:
                placed[length] += many
        assert placed == Counter(counts)
        total = sum(k * v for k, v in counts.items())
        assert sum(many for many, _ in runs) <= max(total / 2048, sum(v for k, v in counts.items() if k > 1024)) * 1.02 + 2


def test_packed_documents_hold_their_tokens(spark):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(TOKENIZER)
    random = np.random.default_rng(7)
    texts = [None, "", " ", "Don't STOP <|endoftext|>x <|ENDOFTEXT|> é́ é ß İI  a b 12,5", "a" * 30_000, "1" * 5_000]
    texts += [" ".join("".join(random.choice(list("abcdeé'1."), 6)) for _ in range(random.integers(1, 1500))) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(7, texts[7], "x")], "doc_id long, text string, length string")
    rows = packing.pack(docs, TOKENIZER).collect()
    ids = [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4") for t in texts]
    for r in rows:
        piece = ids[r.doc_id][r.start:r.start + r.length]
        assert r.start == 2048 * r.piece and len(piece) == r.length and zlib.crc32(piece.tobytes()) == r.ids_crc32
    assert Counter(r.doc_id for r in rows) == Counter({i: -(-len(x) // 2048) * (1 + (i == 7)) for i, x in enumerate(ids)})
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 2048
    whole = packing.packed_sequences(docs, TOKENIZER).collect()
    assert sum(len(r.ids) for r in whole) == sum(r.length for r in rows) and len(whole) == len(ends)
    assert packing.pack(docs.limit(0), TOKENIZER).count() == 0


def test_new_words_are_tokenised_in_small_groups(monkeypatch):
    with open(TOKENIZER, encoding="utf-8") as f:
        tokens = packing.WordTokens(f.read())
    data = np.frombuffer(" ".join(f"w{i}" for i in range(500)).encode(), np.uint8)
    expected, _ = tokens.read(data, np.array([0, len(data)]))
    tokens._forget()
    asked, whole = [], tokens.tokenizer

    class Watched:
        def encode_batch_fast(self, texts, **options):
            asked.append(len(texts))
            return whole.encode_batch_fast(texts, **options)

    tokens.tokenizer = Watched()
    monkeypatch.setattr(packing, "NEW_WORDS", 64)
    ids, first = tokens.read(data, np.array([0, len(data)]))
    assert max(asked) <= 64 and sum(asked) == 500
    assert ids.tolist() == expected.tolist() and first.tolist() == [0, len(ids)]


def test_ties_between_different_vectors_go_to_smaller_ids():
    rng = np.random.default_rng(6)
    points = rng.choice([-1.0, 1.0], size=(900, 8))
    rows, found = neighbours.search(points[:30], points, 5, confidence=1.0)
    for query, own, best in zip(points[:30], rows, found):
        product = points @ query
        want = np.lexsort((np.arange(len(points)), -product))[:5]
        assert own.tolist() == want.tolist() and best.tolist() == product[want].tolist()
