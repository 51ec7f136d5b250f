"""Held-out accuracy of the learned operators, and the source mixture."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from yardstick.llm import language, mixing, toxicity
from yardstick.llm.shared import held_out


def test_language_profiles_on_held_out_texts(spark):
    rng = random.Random(4)
    words = {"xx": "kalo mira tenu sopi valu".split(), "yy": "strang knick werft schluck".split(), "zz": "øya ågå ært".split()}
    rows = [(i, " ".join(rng.choices(words[lang], k=30)), lang) for i, lang in enumerate(sorted(words) * 40)]
    docs = spark.createDataFrame([*rows, (500, None, "xx"), (501, "12 !", None), (502, "", "yy")], "doc_id long, text string, lang string")
    found = language.identify_languages(docs, language.learn_profiles(docs)).withColumn("held", held_out(F.col("doc_id"))).collect()
    assert all(r.language.lang == r.lang for r in found if r.held and r.doc_id < 500)
    assert {(r.language.lang, r.language.score) for r in found if r.doc_id >= 500} == {("und", 0.0)}
    assert all(0 <= r.language.score <= 1 for r in found)


def test_toxicity_on_held_out_texts(spark):
    """The insults are invented stems, met with endings that training never showed."""
    rng = random.Random(5)
    plain = ["".join(rng.choices("aeioulmnrst", k=5)) for _ in range(200)]

    def text(toxic, i):
        words = rng.choices(plain, k=40)
        return " ".join([*words[:20], *([f"grobz{i}"] if toxic else []), *words[20:]])

    rows = [(i, text(i % 4 == 0, i), i % 4 == 0) for i in range(400)]
    docs = spark.createDataFrame([*((i, t) for i, t, _ in rows), (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([*((i, int(x)) for i, _, x in rows), (900, None), (None, 1)], "doc_id long, toxic int")
    scores = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).withColumn("held", held_out(F.col("doc_id"))).collect() if r.held or r.doc_id >= 900}
    right = [(scores[i] >= 0.5) == x for i, _, x in rows if i in scores]
    assert sum(right) / len(right) > 0.95
    assert scores[900] == scores[901] < 0.5
    assert toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels.limit(0))).where("toxicity > 0.5").count() == 0


@pytest.fixture()
def sources(spark):
    sizes = {"big": 600, "middle": 200, "small": 40, None: 10}
    rows = [(f"{s}-{i}", s, "x" * 40) for s, n in sizes.items() for i in range(n)]
    return spark.createDataFrame(rows, "doc_id string, source string, text string")


def test_mixture_keeps_to_the_repeat_limit(sources):
    mixed = mixing.mix_sources(sources, max_repeats=2.5).toPandas()
    count = mixed.groupby("source", dropna=False).size()
    whole = sources.toPandas().groupby("source", dropna=False).size()
    repeats = count / whole
    assert repeats["big"] == 1 and repeats.max() == pytest.approx(2.5, abs=0.05)
    assert mixed["doc_id"].nunique() == 850
    assert mixed["place"].between(0, 1).all()
    for _, own in mixed.groupby("source", dropna=False):  # every epoch but the last holds each document once
        assert not own.duplicated(["doc_id", "epoch"]).any()
    first_half = mixed[mixed["place"] < 0.5].groupby("source", dropna=False).size() / count
    assert first_half["big"] == pytest.approx(0.5, abs=0.1)


def test_whole_repeats_lose_no_document(sources):
    mixed = mixing.mix_sources(sources.where("source in ('big', 'small')"), max_repeats=2.0)
    assert {r.source: r["count"] for r in mixed.groupBy("source").count().collect()} == {"big": 600, "small": 80}


@pytest.mark.parametrize("block_rows", [mixing.BLOCK_ROWS, 16])
def test_mixture_meets_entropy_and_budget(sources, monkeypatch, block_rows):
    monkeypatch.setattr(mixing, "BLOCK_ROWS", block_rows)
    mixed = mixing.mix_sources(sources, max_repeats=100, entropy=0.9, budget=4000).toPandas()
    share = mixed.groupby("source", dropna=False).size() / len(mixed)
    assert -sum(p * math.log(p) for p in share) == pytest.approx(0.9, abs=0.03)
    assert len(mixed) == pytest.approx(400, abs=4)  # ten tokens each


def test_mixture_of_nothing_and_of_empty_texts(spark, sources):
    assert mixing.mix_sources(sources.limit(0)).count() == 0
    empty = sources.withColumn("text", F.lit(None).cast("string"))
    assert mixing.mix_sources(empty).count() == 850


def test_targets_beyond_plain_shares(sources):
    """An entropy below that of the plain shares needs an exponent above 1; one that no mixture keeps to is refused."""
    shares = [r.n for r in mixing.mix_sources(sources).groupBy("source").agg(F.countDistinct("doc_id").alias("n")).collect()]
    plain = -sum(n / sum(shares) * math.log(n / sum(shares)) for n in shares)
    mixed = mixing.mix_sources(sources, entropy=0.8 * plain, max_repeats=1000.0)
    assert mixed.count() > 0
    with pytest.raises(ValueError, match="no mixture"):
        mixing.mix_sources(sources, max_repeats=1.0, budget=1e12)
