"""The corpus jobs and the pipeline on small tables, against slow versions of what they return.

All texts, names and addresses are made up for these tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.test_near_duplicates import groups, slow_fingerprint
from tests.llm.test_texts import PERSONAL, SLOW, confirmed
from yardstick.llm import jobs

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def digest(parts) -> str:
    return hashlib.sha256(",".join(parts).encode()).hexdigest()


def write_documents(spark, folder: str, texts) -> None:
    rows = [(i, text, "xx", f"s{i % 3}", len(text or "")) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, DOCUMENTS).repartition(5).write.parquet(f"{folder}/documents.parquet")


def words(text: str | None) -> list[str]:
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def test_personal_data_digests(spark, scratch_dir):
    texts = [text for text in PERSONAL if len(text or "") < 40_000]
    write_documents(spark, scratch_dir, texts)
    for row in jobs.personal_data_spans(spark, scratch_dir).collect():
        found = sorted(
            (m.start(), rank, m.end(), kind)
            for rank, (kind, pattern) in enumerate(SLOW.items())
            for m in re.finditer(pattern, texts[row.doc_id] or "")
            if confirmed(kind, m[0])
        )
        base = [f"{kind}:{start}:{end}" for start, _, end, kind in found]
        counts = Counter(kind for *_, kind in found)
        assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == tuple(counts[kind] for kind in SLOW)
        assert row.base_sha256 == digest(base)
        assert set(base) <= set(row.spans.split(","))


def test_benchmark_digests(spark, scratch_dir):
    rng = random.Random(8)
    vocabulary = ["Alpha", "beta", "Été", "x1", "ÉTÉ", "no"]
    items = [(f"b{i}", " ".join(rng.choices(vocabulary, k=rng.choice([0, 2, 9, 10, 14])))) for i in range(30)] + [("none", None)]
    texts = [None, "", "..."]
    for _ in range(80):
        parts = [" ".join(rng.choices(vocabulary, k=rng.randint(0, 12)))]
        if rng.random() < 0.6:
            own = (rng.choice(items)[1] or "").split(" ")
            start = rng.randint(0, 3)
            parts.append("-".join(own[start : start + rng.randint(9, 14)]).upper())
        texts.append(", ".join([*parts, "end"]))
    write_documents(spark, scratch_dir, texts)
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    hits = 0
    for row in jobs.benchmark_hits(spark, scratch_dir).collect():
        own = words(texts[row.doc_id])
        hit, found = set(), set()
        for item, text in items:
            wanted = words(text)
            length = min(10, len(wanted))
            windows = {tuple(wanted[i : i + length]) for i in range(len(wanted) - length + 1)} if wanted else set()
            for start in range(len(own) - length + 1):
                if tuple(own[start : start + length]) in windows:
                    hit.update(range(start, start + length))
                    found.add(item)
        assert tuple(row) == (row.doc_id, len(own), len(hit), len(found), digest(sorted(found)), bool(hit))
        hits += bool(hit)
    assert 0 < hits < len(texts)


def test_document_groups_show_fingerprints(spark, scratch_dir):
    rng = random.Random(9)
    texts = [" ".join(rng.choices("abcdefgh", k=rng.randint(0, 400))) for _ in range(60)]
    texts += [f"{text} z" for text in texts[:30]] + [texts[3], None, "", " "]
    write_documents(spark, scratch_dir, texts)
    prints = [slow_fingerprint(text) for text in texts]
    near = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 2]
    expected = {(i, f"{prints[i]:016x}", root) for i, root in enumerate(groups(len(texts), near))}
    assert {tuple(row) for row in jobs.document_groups(spark, scratch_dir).collect()} == expected


@pytest.fixture(scope="module")
def plain_texts():
    rng = random.Random(10)
    vocabulary = ["".join(rng.choices("aeioulmnrst", k=6)) for _ in range(300)]
    return [" ".join(rng.choices(vocabulary, k=60)) for _ in range(300)]


def test_pipeline_keeps_clean_documents_only_once(spark, scratch_dir, plain_texts):
    """Documents 0 to 299 are clean; then come insulting ones, copies, a benchmark passage and an address."""
    passage = "the seven quick questions of this small test stand here in a row"
    insulting = [f"{text} grobzka grobzko grobzku grobzki grobzke" for text in plain_texts[100:200]]
    copies = [plain_texts[0].upper(), plain_texts[0], f"  {plain_texts[1]}"]
    others = [f"{plain_texts[2][::-1]} {passage}", f"{plain_texts[3][::-1]} mail ann@host.example now"]
    texts = [*plain_texts, *insulting, *copies, *others]
    write_documents(spark, scratch_dir, texts)
    labels = [(i, 1, int(i >= 300)) for i in range(400)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([("b", passage)], "item_id string, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")

    rows = corpus_pipeline.run(spark, scratch_dir).collect()
    left = {row.doc_id: row.text for row in rows}
    assert not left.keys() & set(range(300, 400))  # insulting
    assert len(left.keys() & {0, 400, 401}) == len(left.keys() & {1, 402}) == 1
    assert left.keys() >= set(range(2, 300))
    assert 403 not in left
    assert left[404] == texts[404].replace("ann@host.example", "<email>")
    assert all(left[i] == texts[i] for i in range(2, 300))
    assert {row.source for row in rows} == {"s0", "s1", "s2"}


def test_pipeline_stages_keep_the_columns(spark, scratch_dir, plain_texts):
    """Also of tables without rows, and of rows whose values are all null."""
    write_documents(spark, scratch_dir, plain_texts[:40])
    labels = spark.createDataFrame([(i, 1, i % 2) for i in range(40)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    documents = spark.createDataFrame([(None,) * 5, (1, "", "xx", "s", 0)], DOCUMENTS)
    for name, stage in corpus_pipeline.STAGES:
        for docs in (documents, documents.limit(0)):
            after = stage(spark, docs, scratch_dir)
            assert after.columns[:5] == docs.columns, name
            assert after.count() <= docs.count() or name == "mixture"
