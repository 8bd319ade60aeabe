"""Spelling variants, licenses and fill-in-the-middle against plain loops. All texts are made up for the tests."""

import hashlib
import random
import re
from collections import Counter

import pytest

from tideline.llm import fill_in_middle, license_scan, spelling

ODD = ["", None, " ", "a", "é", "日本語" * 50, "a" * 70_000, "\x00\x7f", "<P>x", "🙂🙂🙂", "tail<", "é" * 9 + "z"]


def _docs(spark, texts, clash=False):
    rows = [(i, text, "x", i) for i, text in enumerate(texts)]
    names = "doc_id long, text string, template string, w long" if clash else "doc_id long, text string, lang string, n_chars long"
    return spark.createDataFrame(rows, names)


def _variants(texts):
    """All pairs of words compared by what they share at both ends."""
    count = Counter()
    for text in texts:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        count.update(w for w in re.findall("[A-Za-zÀ-ÿ]+", lower) if len(w) >= 7)
    count = {w: n for w, n in count.items() if n >= 2}

    def near(a, b):
        if a == b or abs(len(a) - len(b)) > 1:
            return False
        start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
        end = next((i for i, (x, y) in enumerate(zip(a[::-1], b[::-1])) if x != y), min(len(a), len(b)))
        return start + end >= max(len(a), len(b)) - 1

    best = {w: [x for x in count if near(w, x)] for w in count}
    form = {}
    for w, others in best.items():
        top = min(others, key=lambda x: (-count[x], x), default=None)
        form[w] = top if top and count[top] >= 10 * count[w] else None
    rows = []
    for w in count:
        root = w
        while form[root]:
            root = form[root]
        rows.append((w, form[w], root, count[w], len(best[w]), count[form[w]] if form[w] else None))
    return sorted(rows)


def test_variants_match_all_pairs(spark):
    rng = random.Random(4)
    words = ["aaaaaaa", "letters", "Étoilées", "straßen", "b" * 40, "abcabcabcabc", "ÿÿÿÿÿÿÿÿ"]
    texts = list(ODD)
    for word in words:
        edits = {word, word[:-1], word[1:], word + "q", "q" + word, word[:3] + "xy" + word[3:], word[:3] + word[4:]}
        edits |= {word[:i] + c + word[i + k:] for i in range(len(word)) for c in "ab" for k in (0, 1) if rng.random() < 0.5}
        for edit in edits:
            texts.append(f"{edit}, " * rng.choice([1, 2, 3, 25, 300]))
    want = _variants(texts)
    got = spelling.spelling_variants(_docs(spark, texts, clash=True))
    assert sorted(map(tuple, got.collect())) == want
    assert len([r for r in want if r[1] != r[2] and r[1]]) > 1 and max(r[4] for r in want) > 10


@pytest.mark.parametrize("cells", [1, 300])
def test_variants_in_small_blocks(spark, monkeypatch, cells):
    monkeypatch.setattr(spelling, "CELLS", cells)
    texts = [f"{'letters'[:i]}{c}{'letters'[i + k:]} " * 2 for i in range(8) for c in "abcdef" for k in (0, 1)]
    assert sorted(map(tuple, spelling.spelling_variants(_docs(spark, texts)).collect())) == _variants(texts)
    assert spelling.spelling_variants(_docs(spark, texts).limit(0)).count() == 0


def test_licenses_match_a_plain_scan(spark):
    rng = random.Random(2)
    parts = ["mit", "license", "License", "apache", "general", "public", "PUBLIC", "gnu", "été", "x", "mİt", "the"]
    texts = [*ODD, *[rng.choice([" ", ", ", "-"]).join(rng.choices(parts, k=rng.randrange(90))) for _ in range(80)]]
    names = {"mit": ["mit", "license"], "apache": ["apache", "license"], "gpl": ["general", "public", "license"]}
    want = []
    for i, text in enumerate(texts):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        found = [(at, label) for label, name in names.items() for at in range(len(words)) if words[at:at + len(name)] == name]
        places = [at for at, _ in found]
        want.append((i, len(words), len(found), min(places, default=None), max(places, default=None), ",".join(sorted({x for _, x in found}))))
    report = license_scan.license_report(_docs(spark, texts, clash=True))
    assert sorted(tuple(r)[:6] for r in report.collect()) == want
    assert sum(r[2] for r in want) > 50


def test_quoted_licenses_with_changes(spark):
    quote = next(t.text for t in license_scan.TEMPLATES if t.label == "mit" and not t.name).split()
    changed = quote[:12] + ["kindly", "and"] + quote[12:30] + quote[33:]
    texts = ["so " * 9 + " ".join(quote), " ".join(changed).upper(), " ".join(quote[:15]), "Licensed under CC BY-NC 4.0", " ".join(quote * 2)]
    docs = _docs(spark, texts + texts[:1])
    rows = {r.doc_id: [(s.label, s.start, s.end) for s in r.licenses] for r in license_scan.find_licenses(docs.union(docs)).collect()}
    n = len(license_scan.find_licenses(docs.limit(1)).first().licenses) and len(re.findall("[A-Za-z0-9]+", texts[0])) - 9
    assert rows[0] == rows[5] == [("mit", 9, 9 + n)]
    assert [s[0] for s in rows[1]] == ["mit"] and rows[2] == [] and rows[3] == [("cc", 0, 4)]
    assert rows[4] == [("mit", 0, n), ("mit", n, 2 * n)]
    assert license_scan.find_licenses(docs.limit(0)).count() == 0


def test_middle_moves_and_comes_back(spark):
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choices("ab é日🙂<S\n", k=rng.randrange(60))) for _ in range(400)]
    docs = _docs(spark, texts)
    rows = {r.doc_id: r for r in fill_in_middle.fill_in_middle(docs.union(docs.where("doc_id < 3"))).collect()}
    digests = {r.doc_id: r for r in fill_in_middle.fill_in_middle_report(docs).collect()}
    forms = Counter()
    for i, text in enumerate(texts):
        text = text or ""
        draw = [int(hashlib.sha256(f"1:{i}".encode()).hexdigest()[k:k + 8], 16) for k in range(0, 32, 8)]
        a, b = sorted(d % (len(text) + 1) for d in draw[:2])
        if not text or re.search("<[PSM]>", text) or draw[2] % 100 >= 90:
            want = ("plain", None, None, text)
        elif draw[3] % 100 < 20:
            want = ("spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}")
        else:
            want = ("psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}")
        assert tuple(rows[i]) == (i, len(text), *want)
        assert digests[i].restored_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert digests[i].output_sha256 == hashlib.sha256(want[3].encode()).hexdigest()
        forms[want[0]] += 1
    assert min(forms.values()) > 20
    assert fill_in_middle.fill_in_middle(docs.limit(0)).count() == 0
