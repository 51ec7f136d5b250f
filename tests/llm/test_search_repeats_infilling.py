"""Ranked search, repeated passages and fill-in-the-middle texts against slow definitions."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from yardstick.llm import infilling, jobs, repeats, search
from yardstick.llm.contamination import words_of

DOCUMENTS = "doc_id long, text string, rank string"


def test_search_equals_scoring_every_document(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(40)] + ["Été", "ÉTÉ", "x1"]
    texts = [" ".join(rng.choices(vocabulary, range(1, 44), k=rng.randint(0, 60))) for _ in range(300)]
    rows = [*enumerate(texts), (300, None), (301, ""), (302, texts[5]), (303, texts[5]), (None, texts[5]), (7, texts[8])]
    queries = [("a", "w1 w2 W39 x1 été"), ("a", "w38"), ("b", "w40 w41, w0!"), ("none", "absent"), ("empty", None), (None, "w5 w6 w7 w8")]
    documents = spark.createDataFrame([(i, t, "x") for i, t in rows], DOCUMENTS).repartition(7)
    found = search.search(documents, spark.createDataFrame(queries, "item_id string, text string"), top=5)

    counted = [(i, Counter(words_of((t or "").encode()))) for i, t in rows]
    n = sum(bool(c) for _, c in counted)
    total = sum(sum(c.values()) for _, c in counted)
    holds = Counter(word for _, c in counted for word in c)
    terms = defaultdict(set)
    for item, text in queries:
        terms[item].update(words_of((text or "").encode()))
    expected = []
    for item, own in terms.items():
        scored = []
        for i, c in counted:
            length = 10 + 90 * sum(c.values()) * n // total
            weights = {w: math.floor(1000 * math.log((2 * n + 2) / (2 * holds[w] + 1))) for w in own}
            score = sum(weights[w] * (10**9 * c[w] // (1000 * c[w] + 8 * length)) for w in own)
            scored += [(-score, i is None, i)] if score else []
        best = sorted(scored, key=lambda s: (s[0], s[1], s[2] or 0))[:5]
        expected += [(item, k + 1, i, -score) for k, (score, _, i) in enumerate(best)]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


def test_search_among_no_documents(spark):
    nothing = spark.createDataFrame([], DOCUMENTS)
    assert search.search(nothing, spark.createDataFrame([("a", "w1")], "item_id string, text string")).count() == 0


def _repeated_bytes(documents: list[tuple[int, bytes]], length: int) -> dict[int, bytes]:
    seen, found = set(), {}
    for i, text in sorted(documents):
        hit = bytearray(len(text))
        for start in range(len(text) - length + 1):
            string = text[start : start + length]
            if string in seen:
                hit[start : start + length] = b"\1" * length
            seen.add(string)
        found[i] = bytes(hit)
    return found


@pytest.mark.parametrize("length, small", [(20, False), (100, True)])
def test_repeats_equal_all_strings(spark, monkeypatch, length, small):
    if small:  # many buckets, so that groups are compared across them
        monkeypatch.setattr(repeats, "BUCKET_ANCHORS", 50)
        monkeypatch.setattr(repeats, "BUCKET_PIECES", 7)
    rng = random.Random(length)
    base = "".join(rng.choices("abç ", k=3000))
    texts = {100: "a" * 1000, 101: "a" * 150, 102: "", 103: None, 104: base, 105: base}
    texts[106] = "".join(rng.choices("abcdefgh ", k=600_000)) + base  # longer than a block
    for i in range(40):
        cuts = [(rng.randrange(2800), rng.randint(1, 3 * length)) for _ in range(rng.randint(0, 6))]
        texts[i] = "".join(base[a : a + n] + "".join(rng.choices("xyz", k=rng.randint(0, length))) for a, n in cuts)
    rows = [*texts.items(), (105, base)]  # a repeated row gets what its copy gets
    documents = spark.createDataFrame([(i, t, "x") for i, t in rows], DOCUMENTS).repartition(5)
    marked = repeats.mark_repeats(documents, length=length)
    kept = marked.select("doc_id", repeats.without_ranges(F.col("text"), F.col("repeats")).alias("kept"))
    hits = _repeated_bytes([(i, (t or "").encode()) for i, t in texts.items()], length)
    expected = [(i, bytes(c for c, hit in zip((t or "").encode(), hits[i]) if not hit)) for i, t in rows]
    assert sorted((r.doc_id, bytes(r.kept)) for r in kept.collect()) == sorted(expected)


def test_repeats_in_no_documents(spark):
    assert repeats.mark_repeats(spark.createDataFrame([], DOCUMENTS)).count() == 0


UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def test_infilling_job_cuts_and_restores_every_text(spark, scratch_dir):
    rng = random.Random(1)
    texts = [" ".join(rng.choices(["a", "bé", "😀c", "$1", "\\", "\n", " "], k=rng.randint(0, 30))) for _ in range(200)]
    texts += [None, "", " \t ", "has <S> inside", "word " * 200_000]
    spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCUMENTS).write.parquet(f"{scratch_dir}/documents.parquet")
    forms = Counter()
    for row in jobs.infilling_texts(spark, scratch_dir).collect():
        text = texts[row.doc_id] or ""
        units = UNIT.findall(text)
        digest = hashlib.sha256(f"42:{row.doc_id}".encode()).hexdigest()
        draws = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
        a, b = sorted(draw % (len(units) + 1) for draw in draws[:2])
        parts = ["".join(part) for part in (units[:a], units[a:b], units[b:])]
        lengths = len(parts[0]), len(parts[1])
        if not text or "<S>" in text or draws[2] % 100 >= 50:
            form, output, lengths = "plain", text, (None, None)
        elif draws[3] % 100 < 80:
            form, output = "spm", f"<S>{parts[2]}<P>{parts[0]}<M>{parts[1]}"
        else:
            form, output = "psm", f"<P>{parts[0]}<S>{parts[2]}<M>{parts[1]}"
        digests = [hashlib.sha256(t.encode()).hexdigest() for t in (output, text)]
        assert tuple(row) == (row.doc_id, len(units), form, *lengths, *digests)
        forms[form] += 1
    assert len(forms) == 3


def test_infilling_of_no_documents(spark):
    assert infilling.rearrange_middles(spark.createDataFrame([], DOCUMENTS)).count() == 0
