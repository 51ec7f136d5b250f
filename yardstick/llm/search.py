"""Ranked lexical search with pair-bound MaxScore.

Documents stay where they are: every batch of them becomes a small inverted
index over the terms that the queries ask for.  Beside each term's greatest
impact the index holds the greatest joint impact of term pairs, taken from the
intersection of their lists.  A query adds up its rarest terms first and stops
opening lists once the bound on all terms left, put together from terms and
pairs, can't lift a new document among the best; only documents still within
reach are looked up in the lists left.  The result is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise, repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yardstick.llm.contamination import words_of

#: A term's impact is its weight times tf / (tf + K1 * (1 - B + B * length / mean length)), in whole numbers.
K1, B = 0.8, 0.9
#: Characters of query text that are sent to the tasks at once; more are searched in several passes.
BLOCK_CHARACTERS = 20_000_000
#: Groups in which the tasks' best are ranked first.
RANKING_GROUPS = 1000
#: Stands for a missing id, so that it comes last among equal scores.
NO_ID = (1 << 63) - 1


@dataclass(frozen=True)
class Postings:
    """Query terms in a batch of texts: ``document`` (position in the batch), ``term`` and ``times``."""

    lengths: np.ndarray
    document: np.ndarray
    term: np.ndarray
    times: np.ndarray


def read_postings(texts: Iterable[bytes | None], vocabulary: dict[bytes, int]) -> Postings:
    lengths, documents, terms, times = [], [], [], []
    for at, text in enumerate(texts):
        words = words_of(text)
        lengths.append(len(words))
        known = np.fromiter(map(vocabulary.get, words, repeat(-1)), np.int64, len(words))
        found, often = np.unique(known[known >= 0], return_counts=True)
        documents.append(np.full(len(found), at))
        terms.append(found)
        times.append(often)
    joined = (np.concatenate([np.empty(0, np.int64), *parts]) for parts in (documents, terms, times))
    return Postings(np.array(lengths, np.int64), *joined)


@dataclass(frozen=True)
class Collection:
    """Figures of the whole table that scores depend on: documents with a term, all their terms, and term weights."""

    documents: int
    terms: int
    weights: np.ndarray

    def impacts(self, found: Postings) -> np.ndarray:
        percent = round(100 * B)
        length = 100 - percent + percent * found.lengths * self.documents // max(1, self.terms)
        saturated = 1_000_000_000 * found.times // (1000 * found.times + round(10 * K1) * length[found.document])
        return self.weights[found.term] * saturated


class Index:
    """Inverted index of a batch, with the greatest impact of each term and of each pair in ``pairs``."""

    def __init__(self, found: Postings, impacts: np.ndarray, terms: int, pairs: Iterable[tuple[int, int]]):
        order = np.argsort(found.term, kind="stable")
        self.size = len(found.lengths)
        self.starts = np.searchsorted(found.term[order], np.arange(terms + 1))
        self.document, self.impact = found.document[order], impacts[order]
        self.most = np.zeros(terms, np.int64)
        np.maximum.at(self.most, found.term, impacts)
        self.joint = {}
        scratch = np.zeros(self.size, np.int64)
        for left, right in pairs:
            if self.most[left] and self.most[right]:
                (documents, own), (others, theirs) = self.postings(left), self.postings(right)
                scratch[documents] = own
                both = scratch[others]
                self.joint[left, right] = int(np.where(both > 0, both + theirs, 0).max())
                scratch[documents] = 0

    def postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        part = slice(self.starts[term], self.starts[term + 1])
        return self.document[part], self.impact[part]

    def bounds(self, query: list[int]) -> list[int]:
        """Most that a document can score with the first 0, 1, 2 ... terms of the query.

        Two neighbouring terms add no more than their joint maximum where they
        meet and the greater of both where they don't, so the bound is the
        least over all ways to take terms singly or as such pairs.
        """
        most = self.most[query].tolist()
        bounds = [0]
        for i, own in enumerate(most):
            bound = bounds[i] + own
            if i:
                pair = max(self.joint.get((query[i - 1], query[i]), 0), most[i - 1], own)
                bound = min(bound, bounds[i - 1] + pair)
            bounds.append(bound)
        return bounds

    def best(self, query: list[int], top: int, needed: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that may be among the ``top``, and their scores; none below ``needed`` counts."""
        bounds, left = self.bounds(query), len(query)
        scores = np.zeros(self.size, np.int64)
        while left and bounds[left] >= needed:
            left -= 1
            documents, impacts = self.postings(query[left])
            scores[documents] += impacts
            if left % 4 == 0 and self.size > top:
                needed = max(needed, int(np.partition(scores, -top)[-top]))
        near = np.flatnonzero((scores > 0) & (scores + bounds[left] >= needed))
        while left:
            left -= 1
            documents, impacts = self.postings(query[left])
            if len(documents):
                at = np.minimum(np.searchsorted(documents, near), len(documents) - 1)
                scores[near] += np.where(documents[at] == near, impacts[at], 0)
            near = near[scores[near] + bounds[left] >= needed]
        return near, scores[near]


def _count(vocabulary):
    """Documents with each term, and after the terms the documents with any and all their terms."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = vocabulary.value
        totals = np.zeros(len(known) + 2, np.int64)
        for frame in frames:
            found = read_postings(frame["text"], known)
            totals[:-2] += np.bincount(found.term, minlength=len(known))
            totals[-2:] += [np.count_nonzero(found.lengths), found.lengths.sum()]
        seen = np.flatnonzero(totals)
        yield pd.DataFrame({"term": seen, "found": totals[seen]})

    return run


def _search(vocabulary, queries, collection: Collection, top: int):
    """The best documents of each query within a partition."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        asked = queries.value
        pairs = {pair for terms in asked for pair in pairwise(terms)}
        none = np.empty(0, np.int64)
        best = [(none, none)] * len(asked)
        for frame in frames:
            found = read_postings(frame["text"], vocabulary.value)
            index = Index(found, collection.impacts(found), len(collection.weights), pairs)
            ids = frame["id"].to_numpy()
            for i, terms in enumerate(asked):
                before, scored = best[i]
                documents, scores = index.best(terms, top, int(scored[-1]) if len(scored) == top else 1)
                ids_now, scores = np.concatenate([before, ids[documents]]), np.concatenate([scored, scores])
                order = np.lexsort((ids_now, -scores))[:top]
                best[i] = ids_now[order], scores[order]
        found = [pd.DataFrame({"query": i, "id": documents, "score": scores}) for i, (documents, scores) in enumerate(best)]
        if found:
            yield pd.concat(found)

    return run


def _ranked(rows: DataFrame, top: int, *groups) -> DataFrame:
    order = Window.partitionBy(*groups).orderBy(F.desc("score"), "id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def search(
    documents: DataFrame,
    queries: DataFrame,
    key: str = "doc_id",
    text_column: str = "text",
    query_key: str = "item_id",
    query_text_column: str = "text",
    top: int = 10,
    block_characters: int = BLOCK_CHARACTERS,
) -> DataFrame:
    """The ``top`` documents with the highest scores above 0 for every query.

    Returns rows ``query`` (its id), ``rank`` (from 1), ``id`` and ``score``;
    equal scores go by ascending id, a missing id last.  Terms are runs of
    ASCII letters and digits and of all other letters and signs beyond ASCII,
    with A-Z lower-cased; each counts once in a query.  Queries that share an
    id are one query with the terms of all; one without terms has no rows.
    Null and empty documents have no terms.  Each row of ``documents`` is
    ranked by itself, repeated ids too.  Ids of documents are whole numbers.
    """
    context = documents.sparkSession.sparkContext
    rows = documents.select(
        F.coalesce(F.col(key).cast("long"), F.lit(NO_ID)).alias("id"), F.col(text_column).cast("binary").alias("text")
    )
    asked = queries.select(F.col(query_key).alias("key"), F.col(query_text_column).cast("binary").alias("text"))
    schema = asked.select(F.lit(0).alias("query"), "key").schema
    size = asked.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / block_characters))
    found = []
    for block in range(blocks):
        terms: dict = {}
        for row in asked.where(F.pmod(F.xxhash64("key"), F.lit(blocks)) == block).collect():
            terms.setdefault(row.key, set()).update(words_of(row.text))
        words = {word: i for i, word in enumerate(sorted(set().union(*terms.values())))}
        vocabulary = context.broadcast(words)
        counted = rows.mapInPandas(_count(vocabulary), "term int, found long").groupBy("term").agg(F.sum("found").alias("found"))
        totals = np.zeros(len(words) + 2, np.int64)
        for row in counted.collect():  # at most one row for each query term, and two
            totals[row.term] = row.found
        n = int(totals[-2])
        weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for df in totals[:-2].tolist()], np.int64)
        # Frequent terms come first: their bounds are the lowest, and most queries share their pairs.
        wanted = [sorted((words[w] for w in own), key=lambda t: (weights[t], t)) for own in terms.values()]
        searched = _search(vocabulary, context.broadcast(wanted), Collection(n, int(totals[-1]), weights), top)
        names = documents.sparkSession.createDataFrame(list(enumerate(terms)), schema)
        best = rows.mapInPandas(searched, "query int, id long, score long")
        best = _ranked(best, top, "query", F.pmod(F.xxhash64("id"), F.lit(RANKING_GROUPS)))
        found.append(_ranked(best, top, "query").join(names, "query"))
    return reduce(DataFrame.unionByName, found).select(
        F.col("key").alias("query"), "rank", F.when(F.col("id") != NO_ID, F.col("id")).alias("id"), "score"
    )
