"""Near-duplicate vectors with equal labels, found through an inverted multi-index.

Each half of the vectors has a codebook of its own; a pair of codes is a cell, so two
short codebooks make a fine grid.  From its own cell a vector visits others, nearest
first: a cell's distance is how far the vector would have to move to lie in it, which
is the sum of the two halves' distances, so two ordered lists and a heap give the cells
in order (multi-sequence traversal).  It stops at the distance within which the wanted
share of vectors of just sufficient similarity lie.  Vectors that meet in a cell are
compared exactly.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from coursepulse.llm.components import connected_components
from coursepulse.llm.tables import stored

THRESHOLD = 0.93
RECALL = 0.9999  # of pairs just similar enough; more similar ones are missed less often
SAMPLE = 16_384  # vectors, about, that the codebooks and the stop distance are fitted on
CELL_VECTORS = 1024  # vectors in a cell, about, were they spread evenly
BLOCK_VECTORS = 512  # vectors of a cell that a task holds; a crowded cell has many blocks
SLICE_VECTORS = 2048  # vectors compared with a block at a time
SEED = 7


@dataclass
class MultiIndex:
    """A codebook for each half of the vectors, and the squared distance at which a traversal stops."""

    codebooks: tuple[np.ndarray, np.ndarray]
    stop: float = np.inf

    def half_distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        """For each half: squared distances to the regions of all codes, 0 for the vector's own."""
        middle, found = self.codebooks[0].shape[1], []
        for half, codes in zip((vectors[:, :middle], vectors[:, middle:]), self.codebooks):
            to_codes = (codes**2).sum(axis=1) - 2 * half @ codes.T  # less the vector's square, which cancels out
            own = to_codes.argmin(axis=1)
            apart = np.sqrt(np.maximum(((codes[:, None] - codes) ** 2).sum(axis=2), 1e-30))
            found.append(((to_codes - to_codes[np.arange(len(half)), own][:, None]) / (2 * apart[own])) ** 2)
            found[-1][np.arange(len(half)), own] = 0
        return found

    def cell(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return first * len(self.codebooks[1]) + second

    def homes(self, distances: list[np.ndarray]) -> np.ndarray:
        return self.cell(*[d.argmin(axis=1) for d in distances])

    def visited(self, first: np.ndarray, second: np.ndarray) -> Iterator[int]:
        """The cells within the stop distance, nearest first, from one vector's distances to the codes of each half."""
        rows, columns = np.argsort(first, kind="stable").tolist(), np.argsort(second, kind="stable").tolist()
        first, second = first.tolist(), second.tolist()
        ahead = [(0.0, 0, 0)]
        while ahead:
            distance, i, j = heapq.heappop(ahead)
            if distance > self.stop:
                return
            yield rows[i] * len(columns) + columns[j]
            if j == 0 and i + 1 < len(rows):
                heapq.heappush(ahead, (first[rows[i + 1]] + second[columns[0]], i + 1, 0))
            if j + 1 < len(columns):
                heapq.heappush(ahead, (first[rows[i]] + second[columns[j + 1]], i, j + 1))


def fit_index(units: DataFrame, count: int, threshold: float, recall: float, cell_vectors: int = CELL_VECTORS) -> MultiIndex:
    """An index for ``count`` unit vectors (column ``unit``), fitted on about ``SAMPLE`` of them.

    For every vector of the sample a partner of exactly the similarity ``threshold`` is
    made in a random direction; the traversal stops where ``recall`` of them are met.
    With a ``recall`` of 1 it stops where no partner can be.
    """
    picked = F.pmod(F.xxhash64("unit"), F.lit(max(count, SAMPLE))) < SAMPLE
    sample = stored(units.where(picked).select("unit"), "vector-sample")
    vectors = np.array([r["unit"] for r in sample.collect()], float)
    codes = max(2, round((count / cell_vectors) ** 0.5))
    middle = -(-vectors.shape[1] // 2)
    halves = F.slice("unit", 1, middle), F.slice("unit", middle + 1, max(vectors.shape[1] - middle, 1))
    fit = lambda half: KMeans(k=codes, seed=SEED, maxIter=10, initMode="random").fit(sample.select(array_to_vector(half).alias("features")))
    index = MultiIndex(tuple(np.array(fit(half).clusterCenters()) for half in halves))
    if recall >= 1:
        index.stop = 2 - 2 * threshold + 1e-9
        return index
    aside = np.random.default_rng(SEED).normal(size=vectors.shape)
    aside -= (aside * vectors).sum(axis=1)[:, None] * vectors
    aside /= np.maximum(np.linalg.norm(aside, axis=1), 1e-30)[:, None]
    partners = index.half_distances(threshold * vectors + (1 - threshold**2) ** 0.5 * aside)
    own = index.half_distances(vectors)
    met = sum(d[np.arange(len(d)), p.argmin(axis=1)] for d, p in zip(own, partners))
    index.stop = float(np.quantile(met, recall))
    return index


def block_links(left: pd.DataFrame, right: pd.DataFrame, threshold: float) -> Iterator[pd.DataFrame]:
    """``node, other, links`` from comparing two sets of vectors, or one with itself.

    ``links`` counts the vectors that a node is linked to, copies included; ``other``
    is the first node that it is joined to through links among these vectors.
    """
    a, b = (np.stack(x["unit"]) for x in (left, right))
    near = a @ b.T >= threshold
    if left is right:
        np.fill_diagonal(near, False)
    rows, columns = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
    near = near[np.ix_(rows, columns)]
    nodes, others = left["node"].to_numpy()[rows], right["node"].to_numpy()[columns]
    least, root = np.full(len(rows), np.iinfo(np.int64).max), others.copy()
    while len(rows):
        before = least
        least = np.minimum(nodes, np.where(near, root, np.iinfo(np.int64).max).min(axis=1))
        root = np.minimum(root, np.where(near, least[:, None], np.iinfo(np.int64).max).min(axis=0))
        if (least == before).all():
            break
    copies = [x["copies"].to_numpy() for x in (left, right)]
    yield pd.DataFrame({"node": nodes, "other": least, "links": near @ copies[1][columns]})
    if left is not right:
        yield pd.DataFrame({"node": others, "other": root, "links": near.T @ copies[0][rows]})


def comparable(vector: Column) -> Column:
    """Whether a vector has a direction: it has numbers, all of them finite and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit_vector(vector: str, width: int) -> Column:
    """The vector in double precision at length 1, with zeros up to ``width`` numbers."""

    @pandas_udf("array<double>")
    def scaled(vectors: pd.Series) -> pd.Series:
        units = np.zeros((len(vectors), max(width, 2)))
        for row, v in zip(units, vectors):
            row[: len(v)] = v
        units /= np.abs(units).max(axis=1, keepdims=True)
        return pd.Series(list(units / np.linalg.norm(units, axis=1, keepdims=True)))

    return scaled(vector)


def near_duplicate_vectors(
    vectors: DataFrame,
    id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    threshold: float = THRESHOLD,
    recall: float = RECALL,
    cell_vectors: int = CELL_VECTORS,
) -> DataFrame:
    """``id, n_links, component_id`` for each row of ``vectors``.

    Two vectors link if their labels are equal and their cosine is at least
    ``threshold``.  ``n_links`` counts the other vectors linked to a vector, and
    ``component_id`` is the smallest id reached over links, its own included.

    Vectors that are NULL, empty, zero or hold NULL or non-finite numbers, vectors
    without label and vectors of different length have no links.  Equal vectors are
    compared once.  Rows without id take part but never name a component; rows that share
    an id are separate vectors; other columns are ignored.  An empty table gives no rows.
    """
    rows = vectors.select(F.col(id).alias("id"), F.col(vector).alias("vector"), F.col(label).alias("label"))
    rows = rows.withColumn("usable", F.col("label").isNotNull() & comparable(F.col("vector")))
    alone = rows.where("NOT usable").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    usable = rows.where("usable").select("id", "label", "vector")
    distinct = usable.groupBy("label", "vector").agg(F.count("*").alias("copies"), F.min("id").alias("first"))
    distinct = stored(distinct.withColumn("node", F.monotonically_increasing_id()), "distinct-vectors")
    size = distinct.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width")).first()
    if not size["n"]:
        return alone.withColumnRenamed("id", id)

    space = F.struct("label", F.size("vector").alias("size")).alias("space")
    nodes = stored(distinct.select("node", "copies", space, unit_vector("vector", size["width"]).alias("unit")), "unit-vectors")
    index = fit_index(nodes, size["n"], threshold, recall, cell_vectors)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            distances = index.half_distances(np.stack(batch["unit"]))
            homes = index.homes(distances)
            # Of two cells only the vectors of the first visit the other, so no pair meets twice.
            visits = [[c for c in index.visited(*d) if c > home] for home, *d in zip(homes, *distances)]
            yield pd.DataFrame({"node": batch["node"], "home": homes, "visits": visits})

    placed = stored(nodes.select("node", "unit").mapInPandas(place, "node long, home long, visits array<long>"), "vector-cells")
    placed = nodes.join(placed, "node")
    cells = placed.groupBy("space", F.col("home").alias("cell")).agg(F.ceil(F.count("*") / BLOCK_VECTORS).alias("blocks"))
    met = placed.select("node", "copies", "space", "unit", "home", F.explode(F.concat(F.array("home"), "visits")).alias("cell"))
    at_home, own = F.col("cell") == F.col("home"), F.pmod(F.xxhash64("node"), F.col("blocks"))
    # A vector is held by one block of its cell and is compared with the later ones, and with all blocks of other cells.
    start = F.when(at_home, own).otherwise(0)
    met = met.join(cells, ["space", "cell"]).withColumn("block", F.explode(F.sequence(start, F.col("blocks") - 1)))
    met = met.select("node", "copies", "unit", (~at_home | (F.col("block") != own)).alias("visitor"), F.xxhash64("space", "cell", "block").alias("place"), "space", "cell", "block")
    met = met.repartition("space", "cell", "block").sortWithinPartitions("space", "cell", "block", "visitor")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, held = None, None
        for batch in batches:
            for block, rows in batch.groupby("place", sort=False):
                if block != at:
                    at, held = block, None
                for first in range(0, len(rows), SLICE_VECTORS):
                    part = rows.iloc[first : first + SLICE_VECTORS]
                    own, visitors = part[~part["visitor"]], part[part["visitor"]]
                    if held is not None and len(own):
                        yield from block_links(own, held, threshold)
                    if len(own):
                        yield from block_links(own, own, threshold)
                        held = own if held is None else pd.concat([held, own])
                    if held is not None and len(visitors):
                        yield from block_links(visitors, held, threshold)

    links = stored(met.mapInPandas(compare, "node long, other long, links long"), "vector-links")
    counted = links.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(links, "node", "other")
    named = distinct.join(counted, "node", "left").join(groups, "node", "left")
    named = named.select("label", "vector", "first", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component"))
    least = named.groupBy("component").agg(F.min("first").alias("component_id"))
    found = usable.join(named.join(least, "component").drop("first", "component"), ["label", "vector"])
    return found.select("id", "n_links", "component_id").unionByName(alone).withColumnRenamed("id", id)
