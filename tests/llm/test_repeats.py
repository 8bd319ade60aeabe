"""Near duplicates and repeated passages against brute force; all texts are made up for these tests."""

import hashlib
import re
from collections import Counter

import numpy as np
import pytest

from tideline.llm import near_duplicates, repeated_bytes, repeated_words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts():
    random = np.random.default_rng(8)
    lexicon = ["".join(random.choice(list("abcdeéß"), 4)) for _ in range(3000)]
    some = lambda n: [str(w) for w in random.choice(lexicon, n)]
    passage, base = some(45), some(150)
    out = [None, "", " \n", "one", "One", "one two three", "ONE two  three", "one two three four", "one two three four five",
           "0 one two three four five", "again " * 300, "again " * 41, "x" * 199, "y" * 200, "y" * 200, "z" * 5000, "é" * 100 + "!", "é" * 100]
    out += [" ".join(some(random.integers(1, 200))) for _ in range(60)]
    out += [" ".join(some(30) + passage + some(30)) for _ in range(90)]
    for i in range(120):  # near copies, some of them a little under the limit
        words = list(base)
        for at in random.integers(0, 150, random.integers(0, 7)):
            words[at] = some(1)[0]
        out.append(" ".join(words))
    return out + [out[20]] * 5 + [out[20].upper()]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [(20, texts[20], "x", "y"), (None, texts[20], "x", "y")],
                                 "doc_id long, text string, component_id string, places string").repartition(6)


def test_near_duplicates(docs, texts):
    sets = []
    for text in texts:
        words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
        sets.append({tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    label = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and label[i] != label[j] and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    rows = near_duplicates.duplicate_report(docs).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), label[r.doc_id], label[r.doc_id] == r.doc_id)
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns and len({r.doc_id for r in kept.collect()}) == kept.count()


def test_repeated_words(docs, texts):
    rows = repeated_words.repeated_words_report(docs).collect()
    assert len(rows) == len(texts)
    seen, got = set(), {r.doc_id: r for r in rows}
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        gone = set()
        for at in range(len(words) - 19):
            window = tuple(words[at:at + 20])
            gone |= set(range(at, at + 20)) if window in seen else set()
            seen.add(window)
        kept = " ".join(w for at, w in enumerate(words) if at not in gone)
        assert (got[i].n_words, got[i].n_removed) == (len(words), len(gone))
        assert got[i].kept_sha256 == hashlib.sha256(kept.encode()).hexdigest()


def check_repeated_bytes(docs, texts):
    raw = [(t or "").encode() for t in texts]
    counts = Counter(t[i:i + 200] for t in raw for i in range(len(t) - 199))
    rows = repeated_bytes.repeated_bytes_report(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = raw[r.doc_id]
        gone = np.zeros(len(text) + 1, int)
        for i in range(len(text) - 199):
            if counts[text[i:i + 200]] > 1:
                gone[i:i + 200] = 1
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(text), gone.sum(), (np.diff(gone, prepend=0) == 1).sum())
        assert r.kept_sha256 == hashlib.sha256(bytes(b for b, g in zip(text, gone) if not g)).hexdigest()


def test_repeated_bytes(docs, texts):
    check_repeated_bytes(docs, texts)


@pytest.mark.parametrize("edge", ["\n", "\0"])
def test_repeated_bytes_at_the_edges_of_documents(spark, edge):
    """Of three copies of a passage, two share one more byte on each side; the third is a whole document, and its neighbours go on alike."""
    random = np.random.default_rng(9)
    texts = []
    for _ in range(20):
        passage, last = ("".join(random.choice(list("abcdefgh"), 230)) for _ in range(2))
        texts += [f"{edge}y{c}{edge}{passage}{edge}{c}y{edge}" for c in "xz"] + [passage]
        texts += [f"{edge}y{c}{last}{edge}" for c in "xz"] + [last]
    check_repeated_bytes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1), texts)


def test_intervals_of_common_prefixes():
    suffixes = sorted(["ab", "abc", "abcd", "abd", "b", "ba"])
    shared = [next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))) for a, b in zip(suffixes, suffixes[1:])]
    assert sorted(repeated_bytes.intervals(shared)) == [(0, 3, 2), (0, 5, 0), (1, 2, 3), (4, 5, 1)]


def test_empty_tables(docs):
    for report in (near_duplicates.duplicate_report, repeated_words.repeated_words_report, repeated_bytes.repeated_bytes_report):
        assert report(docs.limit(0)).count() == 0


@pytest.mark.parametrize("rows_at_once", [3, 2048])
def test_repeats_at_several_anchors_at_once(monkeypatch, rows_at_once):
    """Each anchor gives what it gives alone, though others have the same bytes around them."""
    monkeypatch.setattr(repeated_bytes, "ROWS", rows_at_once)
    random = np.random.default_rng(10)
    before = np.repeat(random.integers(0, 2, (4, repeated_bytes.BEFORE), np.uint8), 10, axis=0)
    after = np.tile(random.integers(0, 2, (5, repeated_bytes.WIDTH), np.uint8), (8, 1))
    after[:, :150] = after[0, :150]
    before[:, :60] = before[0, :60]
    gram = random.integers(0, 4, 40)
    room_before, room_after = random.integers(30, repeated_bytes.BEFORE + 1, 40), random.integers(100, repeated_bytes.WIDTH + 1, 40)

    def found(rows):
        parts = repeated_bytes.repeats_at_anchor(gram[rows], before[rows], after[rows], room_before[rows], room_after[rows])
        return {(int(rows[row]), int(left), int(right)) for part in parts for row, left, right in zip(*part)}

    assert found(np.arange(40)) == set.union(*(found(np.flatnonzero(gram == g)) for g in range(4)))
    for row, left, right in found(np.arange(40)):
        alike = [other for other in np.flatnonzero(gram == gram[row]) if other != row
                 and min(room_before[[row, other]]) >= left and min(room_after[[row, other]]) >= right
                 and (before[other, :left] == before[row, :left]).all() and (after[other, :right] == after[row, :right]).all()]
        assert alike and left + right >= repeated_bytes.WIDTH
