"""Near-duplicate vectors by an exact metric range join.

Pivot vectors partition the unit vectors into cells, each vector going to its
nearest pivot.  A vector within distance r of a vector of another cell must,
by the triangle inequality, be at most that cell's radius plus r from its
pivot, and at most 2r farther from it than from its own pivot.  Cells are
packed into blocks, close ones together, and large cells divided among several.
Vectors are copied to the blocks with cells that they can reach in that sense;
each block then finds its links by itself, again skipping cells out of reach.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardstick.llm.shared import Forest, components, kept

#: Vectors that one task holds at a time to compare others with.
BLOCK_ROWS = 8192
#: Vectors to a cell on average, as long as PIVOTS pivots suffice.
CELL_ROWS = 128
#: Pivots at most; cells grow beyond CELL_ROWS with them.
PIVOTS = 1024
#: Visiting blocks that meet a block in one task; more are shared out.
VISITS = 64


def _units(vectors) -> np.ndarray:
    rows = np.stack([np.asarray(v, np.float64) for v in vectors])
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _distance(cosine: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, 2 - 2 * cosine))


def _close(left: np.ndarray, right: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of pairs with cosine >= ``threshold``: single precision sorts
    out the clear cases, double precision decides those near the threshold."""
    slack = 8 * left.shape[1] * np.finfo(np.float32).eps
    cosine = left.astype(np.float32) @ right.astype(np.float32).T
    i, j = np.nonzero(cosine >= threshold - slack)
    unclear = np.flatnonzero(cosine[i, j] < threshold + slack)
    sure = np.ones(len(i), bool)
    for start in range(0, len(unclear), 65_536):
        part = unclear[start : start + 65_536]
        sure[part] = np.einsum("ij,ij->i", left[i[part]], right[j[part]]) >= threshold
    return i[sure], j[sure]


@dataclass(frozen=True)
class Cells:
    """Pivots, the distance of each cell's farthest vector from its pivot, and the linking distance."""

    pivots: np.ndarray
    radius: np.ndarray
    reach: float

    def reachable(self, units: np.ndarray, distance: np.ndarray, cells=slice(None)) -> np.ndarray:
        """For each vector, ``distance`` away from its own pivot, which of ``cells`` may hold one to link it with."""
        apart = _distance(units @ self.pivots[cells].T)
        return apart <= np.minimum(self.radius[cells], distance[:, None] + self.reach) + self.reach


def _in_chain(pivots: np.ndarray) -> np.ndarray:
    """An order of the pivots in which each is followed by the nearest one left."""
    cosine = pivots @ pivots.T
    order = [0]
    for _ in range(len(pivots) - 1):
        cosine[:, order[-1]] = -np.inf
        order.append(int(cosine[order[-1]].argmax()))
    return np.array(order)


def _packed(sizes: np.ndarray, order: np.ndarray, block_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """The first block of each cell and its number of blocks; only small cells share a block."""
    first, blocks = np.zeros(len(sizes), np.int64), np.ones(len(sizes), np.int64)
    block, filled = 0, 0
    for cell in order:
        if filled and filled + sizes[cell] > block_rows:
            block, filled = block + 1, 0
        first[cell], blocks[cell] = block, max(1, math.ceil(sizes[cell] / block_rows))
        if blocks[cell] > 1:
            block += blocks[cell]
        else:
            filled += sizes[cell]
    return first, blocks


def _joined(threshold: float, cells: Cells):
    """Links of each block with itself and its visitors, from partitions
    sorted by place with the block's own vectors first."""

    def near_pairs(others: np.ndarray, distance: np.ndarray, units: np.ndarray, held: np.ndarray, starts: np.ndarray):
        """Positions of linked pairs; ``units`` are sorted by cell, those of cell ``held[k]`` from ``starts[k]`` on."""
        near = cells.reachable(others, distance, held)
        if 2 * (near @ np.diff(starts)).sum() > len(others) * len(units):  # one large product is faster than many small ones
            return _close(others, units, threshold)
        found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
        for k in np.flatnonzero(near.any(axis=0)):
            rows = np.flatnonzero(near[:, k])
            i, j = _close(others[rows], units[starts[k] : starts[k + 1]], threshold)
            found.append((rows[i], j + starts[k]))
        return tuple(np.concatenate(part) for part in zip(*found))

    def block_links(home: pd.DataFrame, units: np.ndarray, visitors: pd.DataFrame | None) -> pd.DataFrame:
        others = units if visitors is None else _units(visitors["vector"])
        distance = (home if visitors is None else visitors)["distance"].to_numpy()
        held, starts = np.unique(home["cell"], return_index=True)
        starts = np.append(starts, len(home))
        size, own = len(units), visitors is None
        rows = home if own else pd.concat([home, visitors], ignore_index=True)
        copies, links = rows["copies"].to_numpy(), np.zeros(len(rows), np.int64)
        forest, shift = Forest(len(rows)), 0 if own else size
        for start in range(0, len(others), 1024):
            part = slice(start, start + 1024)
            i, j = near_pairs(others[part], distance[part], units, held, starts)
            i = i + start + shift
            apart = i != j
            i, j = i[apart], j[apart]
            links += np.bincount(i, copies[j], len(rows)).astype(np.int64)
            if not own:
                links += np.bincount(j, copies[i], len(rows)).astype(np.int64)
            forest.link(i, j)
        tied = np.flatnonzero(links)
        node = rows["node"].to_numpy()
        return pd.DataFrame({"node": node[tied], "links": links[tied], "root": node[forest.root[tied]]})

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place, home, units = None, [], None

        def settled():
            """The place's own vectors as one block, and their links among themselves."""
            block = pd.concat(home, ignore_index=True).sort_values("cell", ignore_index=True)
            of_block = _units(block["vector"])
            inner = block_links(block, of_block, None) if block["first"].iloc[0] else None
            return block, of_block, inner

        for frame in frames:
            for key, rows in frame.groupby("place", sort=True):
                if key != place:
                    if home and units is None and (inner := settled()[2]) is not None:
                        yield inner
                    place, home, units = key, [], None
                own, visitors = rows[~rows["visits"]], rows[rows["visits"]]
                if len(own):
                    home.append(own)
                if len(visitors) and home:
                    if units is None:
                        block, units, inner = settled()
                        if inner is not None:
                            yield inner
                    yield block_links(block, units, visitors)
        if home and units is None and (inner := settled()[2]) is not None:
            yield inner

    return run


def range_links(vectors: DataFrame, threshold: float, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """All links among distinct vectors ``node``, ``vector``, ``copies`` of one length.

    Returns rows ``node``, ``links`` (how many vectors, copies counted, it was
    found close to) and ``root`` (a vector it is connected with); a node may
    come several times, and its ``links`` then add up.
    """
    total = vectors.count()
    if not total:
        return vectors.select("node", F.lit(0).cast("long").alias("links"), F.col("node").alias("root"))
    pivot_rows = vectors.orderBy(F.xxhash64("vector"), "node").limit(min(PIVOTS, math.ceil(total / CELL_ROWS)))
    pivots = _units([row.vector for row in pivot_rows.select("vector").collect()])
    reach = float(_distance(np.float64(threshold))) + 1e-7  # covers rounding of small distances

    @F.pandas_udf("struct<cell: int, distance: double>")
    def nearest(batch: pd.Series) -> pd.DataFrame:
        apart = _distance(_units(batch) @ pivots.T)
        return pd.DataFrame({"cell": apart.argmin(axis=1).astype(np.int32), "distance": apart.min(axis=1)})

    homes = kept(vectors.withColumn("home", nearest("vector")).select("node", "vector", "copies", "home.*"))
    radius, sizes = np.full(len(pivots), -np.inf), np.zeros(len(pivots), np.int64)
    for row in homes.groupBy("cell").agg(F.count("*").alias("size"), F.max("distance").alias("radius")).collect():
        radius[row.cell], sizes[row.cell] = row.radius, row.size
    cells = Cells(pivots, radius, reach)
    first_block, blocks = _packed(sizes, _in_chain(pivots), block_rows)
    cell_held = np.repeat(np.arange(len(pivots)), blocks)
    holder = np.concatenate([np.arange(first, first + n) for first, n in zip(first_block, blocks)])
    shares = math.ceil((int(holder.max()) + 1) / VISITS)

    @F.pandas_udf("struct<block: long, visits: array<long>>")
    def route(batch: pd.Series, node: pd.Series, cell: pd.Series, distance: pd.Series) -> pd.DataFrame:
        """The block of a vector, and where it visits: of two blocks, one receives the other."""
        cell = cell.to_numpy()
        own = first_block[cell] + (node.to_numpy() * 2_654_435_761 >> 7) % blocks[cell]
        visits = []
        for block, reached in zip(own, cells.reachable(_units(batch), distance.to_numpy())):
            hosts = np.unique(holder[reached[cell_held]])
            hosts = hosts[((hosts < block) == ((hosts + block) % 2 == 0)) & (hosts != block)]
            visits.append(hosts * shares + block % shares)
        return pd.DataFrame({"block": own, "visits": visits})

    columns = ["node", "vector", "copies", "cell", "distance"]
    routed = homes.select(*columns, route("vector", "node", "cell", "distance").alias("to"))
    stays = F.expr(f"transform(sequence(0, {shares - 1}), s -> struct(to.block * {shares} + s as place, false as visits, s = 0 as first))")
    leaves = F.expr("transform(to.visits, p -> struct(p as place, true as visits, false as first))")
    return (
        routed.select(*columns, F.explode(F.concat(stays, leaves)).alias("at"))
        .select(*columns, "at.*")
        .repartition("place")
        .sortWithinPartitions("place", "visits", "cell")
        .mapInPandas(_joined(threshold, cells), "node long, links long, root long")
    )


def linked_vectors(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    threshold: float = 0.9,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Link every two vectors whose cosine is at least ``threshold``.

    Returns one row per row of ``vectors``: ``id``, ``links`` (other rows it is
    linked with directly) and ``component`` (the least id reachable by links,
    its own included).  Equal vectors are compared once.  Null and zero
    vectors, and vectors with a null, infinite or NaN component, link with
    nothing; nor do vectors of different lengths with each other.
    """
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"))
    sound = F.expr(
        "vector is not null and size(vector) > 0 and exists(vector, x -> x <> 0)"
        " and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    )
    usable = F.coalesce(sound, F.lit(False))
    distinct = kept(
        rows.where(usable)
        .groupBy("vector")
        .agg(F.min("id").alias("least"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    lengths = [row[0] for row in distinct.select(F.size("vector")).distinct().collect()]
    links = kept(_all_links(distinct, lengths, threshold, block_rows))
    degrees = links.groupBy("node").agg(F.sum("links").alias("found"))
    rooted = (
        distinct.join(degrees, "node", "left")
        .join(components(links.select("node", "root")), "node", "left")
        .select("vector", "least", "copies", "found", F.coalesce("root", "node").alias("root"))
    )
    named = rooted.groupBy("root").agg(F.min("least").alias("component"))
    known = rooted.join(named, "root").select(
        "vector", (F.col("copies") - 1 + F.coalesce("found", F.lit(0))).alias("links"), "component"
    )
    return (
        rows.where(usable)
        .join(known, "vector")
        .select("id", "links", "component")
        .unionByName(rows.where(~usable).select("id", F.lit(0).cast("long").alias("links"), F.col("id").alias("component")))
    )


def _all_links(distinct: DataFrame, lengths: list[int], threshold: float, block_rows: int) -> DataFrame:
    found = distinct.sparkSession.createDataFrame([], "node long, links long, root long")
    for length in lengths:
        same = distinct.where(F.size("vector") == length).select("node", "vector", "copies")
        found = found.unionByName(range_links(same, threshold, block_rows))
    return found
