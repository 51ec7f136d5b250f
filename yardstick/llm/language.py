"""Language identification by rank-order profiles.

A language's profile lists its most frequent letter n-grams by rank.  A
document is ranked the same way and gets the language from whose profile its
n-grams are least out of place.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yardstick.llm.shared import labelled_texts

#: N-grams in a profile.
PROFILE = 300
#: Texts of each language that its profile is built from at most.
PER_LANGUAGE = 2000
UNDETERMINED = "und"

_WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the text's 1- to 3-letter n-grams, spaces around words included, and their counts."""
    words = _WORD.findall(text.lower()) if text else []
    if not words:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    letters = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    pairs = letters[:-1] << 21 | letters[1:]
    triples = pairs[:-1] << 21 | letters[2:]
    return np.unique(np.concatenate([letters[letters != 32], pairs, triples]), return_counts=True)


def _most_frequent(codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The ``PROFILE`` most frequent codes; among equals the smaller code comes first."""
    return codes[np.argsort(-counts, kind="stable")[:PROFILE]]


def _count_partition(frames):
    totals: dict[str, dict[int, int]] = {}
    for frame in frames:
        for lang, text in zip(frame["lang"], frame["text"]):
            own = totals.setdefault(lang, {})
            codes, counts = ngram_counts(text)
            for code, count in zip(codes.tolist(), counts.tolist()):
                own[code] = own.get(code, 0) + count
    for lang, own in totals.items():
        yield pd.DataFrame({"lang": lang, "code": list(own), "count": list(own.values())})


def learn_profiles(
    texts: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", per_language: int = PER_LANGUAGE
) -> dict[str, list[int]]:
    """Profile of each language in column ``lang``: its n-gram codes, most frequent first.

    Learns from at most ``per_language`` texts of a language, none of them held out.
    """
    rows = texts.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    sample = labelled_texts(rows.select("key", "text"), rows.select("key", "lang"), "key", "lang", per_language)
    place = Window.partitionBy("lang").orderBy(F.desc("count"), "code")
    ranked = (
        sample.select("lang", "text")
        .mapInPandas(_count_partition, "lang string, code long, count long")
        .groupBy("lang", "code")
        .agg(F.sum("count").alias("count"))
        .withColumn("place", F.row_number().over(place))
        .where(F.col("place") <= PROFILE)
    )
    profiles: dict[str, list[int]] = {}
    for row in sorted(ranked.collect(), key=lambda r: (r.lang, r.place)):
        profiles.setdefault(row.lang, []).append(row.code)
    return profiles


class Profiles:
    """Ranks of all profile n-grams in all languages, for comparison at once."""

    def __init__(self, profiles: dict[str, list[int]]):
        self.languages = sorted(profiles)
        self.codes = np.unique(np.concatenate([np.empty(0, np.int64), *map(np.asarray, profiles.values())])).astype(np.int64)
        self.ranks = np.full((len(self.codes) + 1, len(self.languages)), -1)
        for i, language in enumerate(self.languages):
            own = np.asarray(profiles[language])
            self.ranks[np.searchsorted(self.codes, own), i] = np.arange(len(own))

    def identify(self, text: str | None) -> tuple[str, float]:
        """Language of the whole text, and how much nearer it is than the next, from 0 to 1."""
        ranked = _most_frequent(*ngram_counts(text))
        if not len(ranked) or not self.languages:
            return UNDETERMINED, 0.0
        at = np.searchsorted(self.codes, ranked)
        known = at < len(self.codes)
        known[known] = self.codes[at[known]] == ranked[known]
        ranks = self.ranks[np.where(known, at, len(self.codes))]
        out_of_place = np.where(ranks < 0, PROFILE, np.abs(ranks - np.arange(len(ranked))[:, None])).sum(axis=0)
        order = np.argsort(out_of_place, kind="stable")
        best = out_of_place[order[0]]
        following = out_of_place[order[1]] if len(order) > 1 else PROFILE * len(ranked)
        return self.languages[order[0]], float(1 - best / following) if following else 0.0


def identify_languages(
    documents: DataFrame, profiles: dict[str, list[int]], text_column: str = "text", output: str = "language"
) -> DataFrame:
    """``documents`` with a struct column ``output``: ``lang`` and ``score``.

    Null texts and texts without a letter are ``und`` with score 0.
    """
    shared = documents.sparkSession.sparkContext.broadcast(Profiles(profiles))

    @F.pandas_udf("lang string, score double")
    def identified(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.identify(text) for text in texts], columns=["lang", "score"])

    return documents.withColumn(output, identified(F.col(text_column)))
