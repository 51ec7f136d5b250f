"""SimHash groups, vector groups and connected components against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from yardstick.llm import simhash, vectors
from yardstick.llm.shared import components


def groups(size, pairs):
    root = list(range(size))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in pairs:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return [find(i) for i in range(size)]


def test_components_of_paths_stars_and_cycles(spark):
    rng = random.Random(1)
    ids = rng.sample(range(10_000), 400)
    path = list(zip(ids[:150], ids[1:150]))
    star = [(ids[200], x) for x in ids[201:350]]
    cycle = [(ids[360 + i], ids[360 + (i + 1) % 20]) for i in range(20)]
    links = path + star + cycle + [(5, 5)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "node long, root long")).collect()}
    for members in (ids[:150], ids[200:350], ids[360:380]):
        assert {found.get(i, i) for i in members} == {min(members)}
    assert len(found) == 149 + 149 + 19


def slow_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [None, "", " \n ", "One", "É é x  b\tC", "a b c", "a b c a b c a b c", "x" * 70_000])
def test_fingerprint_matches_its_definition(text):
    got = simhash.fingerprint(None if text is None else text.encode(), 3)
    assert got % (1 << 64) == slow_fingerprint(text)


@pytest.mark.parametrize("bucket_rows", [simhash.BUCKET_ROWS, 3])
def test_fingerprint_links_equal_all_pairs(spark, bucket_rows):
    """The second case sends nearly every bucket down the path for crowded ones."""
    rng = random.Random(2)
    prints = {rng.getrandbits(64) for _ in range(60)} | {0, (1 << 64) - 1}
    for _ in range(300):  # chains and clusters of near values
        value = rng.choice(sorted(prints))
        prints.add(value ^ sum(1 << b for b in rng.sample(range(64), rng.choice([1, 2, 3]))))
    prints = sorted(prints)
    pairs = [(i, j) for i in range(len(prints)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 2]
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = simhash.near_links(spark.createDataFrame([(p,) for p in signed], "print long"), 2, bucket_rows)
    place = {p: i for i, p in enumerate(signed)}
    got = groups(len(prints), [(place[r.node], place[r.root]) for r in links.collect()])
    assert got == groups(len(prints), pairs)


def test_one_document_of_each_group_stays(spark):
    rows = [(5, "a b c d e", "x"), (3, "A b c d  e", "y"), (9, None, None), (8, "", "z"), (7, "quite another text here", "x"), (None, "and one without id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component string")
    left = simhash.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in left.collect()) == [0, 3, 7, 8]
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("block_rows", [vectors.BLOCK_ROWS, 20])
def test_vector_links_equal_all_pairs(spark, block_rows):
    """The second case divides the vectors among many cells and blocks."""
    rng = np.random.default_rng(3)
    rows = [rng.normal(size=8) for _ in range(80)]
    rows += [rows[rng.integers(len(rows))] + rng.normal(size=8) * 0.25 for _ in range(200)]
    rows += [rows[0], rows[0], rows[1] * 2]
    data = [(i * 3 + 1, [float(x) for x in np.float32(v)]) for i, v in enumerate(rows)]
    odd = [(2000, None), (2001, [0.0] * 8), (2002, [float("nan")] * 8), (2003, [1.0, None] * 4), (2004, [float("inf")] + [0.0] * 7), (2005, []), (2006, [1.0, 2.0])]
    found = vectors.linked_vectors(spark.createDataFrame(data + odd, "vec_id long, embedding array<float>"), block_rows=block_rows)
    got = {r.id: (r.links, r.component) for r in found.collect()}
    units = np.array([v for _, v in data])
    units /= np.linalg.norm(units, axis=1)[:, None]
    near = units @ units.T >= 0.9
    np.fill_diagonal(near, False)
    component = groups(len(data), zip(*np.nonzero(near)))
    assert got == {data[i][0]: (near[i].sum(), data[component[i]][0]) for i in range(len(data))} | {i: (0, i) for i, _ in odd}


def test_clustered_vectors_skip_most_cells(spark):
    """Thirty clusters: few cells are in reach of a vector, and no link is lost by it."""
    rng = np.random.default_rng(7)
    units = np.repeat(rng.normal(size=(30, 32)), 100, axis=0) + rng.normal(size=(3000, 32)) * 0.25
    units /= np.linalg.norm(units, axis=1)[:, None]
    pivots = units[rng.permutation(3000)[:60]]
    apart = np.sqrt(np.maximum(0, 2 - 2 * units @ pivots.T))
    cell, distance = apart.argmin(axis=1), apart.min(axis=1)
    radius = np.array([distance[cell == c].max(initial=-np.inf) for c in range(60)])
    reach = np.sqrt(0.2) + 1e-9
    reached = vectors.Cells(pivots, radius, reach).reachable(units, distance)
    near = units @ units.T >= 0.9
    assert reached.mean() < 0.2
    assert all(reached[i, cell[near[i]]].all() for i in range(3000))
    found = vectors.linked_vectors(spark.createDataFrame(list(enumerate(units.tolist())), "vec_id long, embedding array<double>"), block_rows=500)
    assert {r.id: r.links for r in found.collect()} == dict(enumerate(near.sum(axis=1) - 1))


def test_no_vectors(spark):
    assert vectors.linked_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_exactly_one_row_stays_whatever_the_ids(spark):
    rows = [(1, "a b c d", 1), (1, "a b c d", 1), (None, "e f g h", 2), (None, "e f g h", 2), (None, "i j k l", 3), (4, "a b c d", 4), (5, "m n", 5)]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, other int"))
    assert sorted((r.text, r.doc_id) for r in kept.collect() if r.doc_id) == [("a b c d", 4), ("m n", 5)]
    assert sorted(r.text for r in kept.collect()) == ["a b c d", "e f g h", "i j k l", "m n"]
