"""Toxicity classifier: a linear model over character n-grams, whose presence
and recurrence are scaled by naive Bayes log-count ratios.  Every n-gram of the
training texts takes part; executors hold the texts and add up the gradients."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardstick.llm.shared import kept, labelled_texts

#: Labelled documents of each class that the model is fitted on at most.
PER_LABEL = 5_000
#: Character n-gram lengths, and the hash buckets they are counted in.
LENGTHS = (4, 5, 6)
BITS = 18
BUCKETS = 1 << BITS
#: Tasks that hold the training texts, and most steps of the fit.
TASKS, STEPS = 8, 40
PENALTY = 1e-4
#: Texts added to the count of each n-gram, in the proportion of the classes.
SMOOTHING = 30


def ngram_buckets(text: str | None) -> np.ndarray:
    """Hash buckets of all character n-grams of a lower-cased text, repeats included.

    Line breaks and spaces count as one character each; the text is framed by
    spaces, so that n-grams can tell the start and end of a word.
    """
    letters = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    letters = np.where(letters < 33, np.uint64(32), letters)
    parts, code = [], letters
    for length in range(2, max(LENGTHS) + 1):
        code = code[:-1] * np.uint64(0x9E3779B97F4A7C15) + letters[length - 1 :]
        if length in LENGTHS:
            mixed = (code ^ (code >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            parts.append((mixed >> np.uint64(64 - BITS)).astype(np.int32))
        if len(code) <= 1:
            break
    return np.concatenate(parts) if parts else np.empty(0, np.int32)


#: A frequent n-gram is a feature of its own from so many repeats on: its
#: bucket is changed by the bits given here.
REPEATS = ((2, 0x55555555 % BUCKETS), (4, 0xAAAAAAAA % BUCKETS))


def features(buckets: np.ndarray) -> np.ndarray:
    """Features of a text's n-grams: each n-gram that occurs, and those that recur."""
    found, times = np.unique(buckets, return_counts=True)
    return np.concatenate([found, *(found[times >= least] ^ bits for least, bits in REPEATS)])


@dataclass(frozen=True)
class ToxicityModel:
    """``weights`` by hash bucket, and ``bias``."""

    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        """Probability of label 1 for the whole text."""
        margin = self.bias + self.weights[features(ngram_buckets(text))].sum(dtype=np.float64)
        return float(1 / (1 + np.exp(-np.clip(margin, -50, 50))))


def _summed(rows: DataFrame, part: Callable[[list[np.ndarray], np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all tasks of the vector that ``part`` makes of a batch of feature lists and labels."""

    def run(frames):
        total = 0
        for frame in frames:
            total = total + part([np.frombuffer(f, np.int32) for f in frame["features"]], frame["toxic"].to_numpy(float))
        if not isinstance(total, int):
            yield pd.DataFrame({"sums": [total.astype(np.float32).tobytes()]})

    return sum(np.frombuffer(row.sums, np.float32).astype(float) for row in rows.mapInPandas(run, "sums binary").collect())


def fit_toxicity(texts: DataFrame, labels: DataFrame, key: str = "doc_id", per_label: int = PER_LABEL) -> ToxicityModel:
    """Fit on at most ``per_label`` texts of each class of ``labels.toxic``.

    ``texts`` holds ``key`` and ``text``.  The texts and their n-grams stay on
    the executors; the driver gets sums over them, one number for each hash
    bucket.  Without texts of both classes every text scores the share of
    toxic labels, or 0 if there are no labels.
    """
    sample = labelled_texts(texts.select(key, "text"), labels.where(F.col("toxic").isin(0, 1)), key, "toxic", per_label)
    sample = kept(sample.select("text", "toxic").repartition(TASKS))
    sizes = {row.toxic: row["count"] for row in sample.groupBy("toxic").count().collect()}
    clean, toxic = sizes.get(0, 0), sizes.get(1, 0)
    if not clean or not toxic:
        return ToxicityModel(np.zeros(BUCKETS, np.float32), 50.0 if toxic else -50.0)

    @F.pandas_udf("binary")
    def found(batch: pd.Series) -> pd.Series:
        return pd.Series([features(ngram_buckets(text)).astype(np.int32).tobytes() for text in batch])

    rows = sample.select("toxic", found("text").alias("features")).persist()
    try:
        of_toxic = _summed(rows, _totals)
        of_clean = _summed(rows, lambda lists, labels: _totals(lists, 1 - labels))
        # Smoothed in proportion to the classes, so that a rare n-gram's ratio stays near 0.
        shares = [(of + SMOOTHING * n / (clean + toxic)) / n for of, n in ((of_toxic[:-1], toxic), (of_clean[:-1], clean))]
        ratios = np.log(shares[0] / shares[1])
        scale = np.append(ratios, 1.0)

        def evaluated(weights: np.ndarray) -> tuple[float, np.ndarray]:
            """Mean loss with its penalty, and the gradient, at these weights (the bias comes last)."""
            shared = rows.sparkSession.sparkContext.broadcast((weights * scale).astype(np.float32))
            sums = _summed(rows, lambda lists, labels: _loss_and_gradient(lists, labels, shared.value)) / (clean + toxic)
            shared.destroy()
            held = np.append(weights[:-1], 0.0)
            return float(sums[0] + PENALTY / 2 * held @ held), sums[1:] * scale + PENALTY * held

        weights = minimised(evaluated, np.zeros(BUCKETS + 1), STEPS)
    finally:
        rows.unpersist()
    return ToxicityModel((weights[:-1] * ratios).astype(np.float32), float(weights[-1]))


def _totals(lists: list[np.ndarray], amounts: np.ndarray) -> np.ndarray:
    """Sum of the texts' amounts for each feature, and last for all texts."""
    each = np.repeat(amounts, [len(own) for own in lists])
    return np.append(np.bincount(np.concatenate(lists), each, BUCKETS), amounts.sum())


def _loss_and_gradient(lists: list[np.ndarray], labels: np.ndarray, weights: np.ndarray) -> np.ndarray:
    margins = np.array([weights[own].sum(dtype=float) for own in lists]) + weights[-1]
    loss = np.logaddexp(0, margins) - labels * margins
    return np.append(loss.sum(), _totals(lists, 1 / (1 + np.exp(-np.clip(margins, -50, 50))) - labels))


def minimised(evaluated: Callable, at: np.ndarray, steps: int, remembered: int = 6) -> np.ndarray:
    """Where a smooth convex function is least, by limited-memory quasi-Newton steps.

    ``evaluated`` gives the function's value and gradient.
    """
    value, slope = evaluated(at)
    past: list[tuple[np.ndarray, np.ndarray, float]] = []
    for _ in range(steps):
        step, taken = slope.copy(), []
        for moved, turned, product in reversed(past):
            taken.append(moved @ step / product)
            step -= taken[-1] * turned
        if past:
            moved, turned, product = past[-1]
            step *= product / (turned @ turned)
        else:
            step /= max(1.0, float(np.linalg.norm(slope)))
        for (moved, turned, product), amount in zip(past, reversed(taken)):
            step += (amount - turned @ step / product) * moved
        rate, gain = 1.0, float(slope @ step)
        following, next_slope = evaluated(at - step)
        while following > value - 1e-4 * rate * gain and rate > 1e-4:
            rate /= 4
            following, next_slope = evaluated(at - rate * step)
        if following >= value:
            break
        moved, turned = -rate * step, next_slope - slope
        if (product := float(moved @ turned)) > 0:
            past = [*past, (moved, turned, product)][-remembered:]
        done = value - following < 1e-4 * value
        at, value, slope = at + moved, following, next_slope
        if done:
            break
    return at


def score_toxicity(documents: DataFrame, model: ToxicityModel, text_column: str = "text", output: str = "toxicity") -> DataFrame:
    """``documents`` with the probability that each whole text is toxic.  Null counts as empty."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(text) for text in texts], dtype=float)

    return documents.withColumn(output, scored(F.col(text_column)))
