"""Groups of nearly equal vectors, found with a product-quantised index.

Vectors lie in inverted lists around coarse centers. What is left of a vector
after its center is coded by subspaces. A vector is compared with the lists of
its nearest centers: first by sums of looked-up table entries, then, where the
code's own error leaves the limit in reach, by the exact cosine. So the codes
lose nothing; only a pair whose lists aren't probed from either side is missed.

Equal vectors count as one, so a vector of a third of all rows is one entry.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placesync.llm.batches import Scratch
from placesync.llm.components import components
from placesync.tables import read_table

LEAST_COSINE = 0.93
PROBES, SUBSPACES, CODEWORDS = 12, 8, 256
# Vectors for each center that the index is fitted to.
SAMPLE_PER_LIST, LEAST_SAMPLE = 40, 4000
ITERATIONS = 8
# Largest blocks of a list that one task compares.
BLOCK_MEMBERS, BLOCK_QUERIES = 4096, 16384
STEP = 1 << 20

PLACED = "label int, list int, home boolean, row long, n long, vector array<float>, probes array<int>"
FOUND = "row long, links long, root long"


def unit(x: np.ndarray) -> np.ndarray:
    x = x.astype(np.float64)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def means(x: np.ndarray, k: int, random: np.random.Generator) -> np.ndarray:
    """Centers of k-means; at most one per row."""
    centers = x[random.permutation(len(x))[:k]]
    for _ in range(ITERATIONS):
        near = nearest(x, centers)
        sums = np.zeros_like(centers)
        np.add.at(sums, near, x)
        counts = np.bincount(near, minlength=len(centers))
        centers = np.where(counts[:, None] > 0, sums / np.maximum(1, counts)[:, None], centers)
    return centers


def nearest(x: np.ndarray, centers: np.ndarray) -> np.ndarray:
    squares = (centers**2).sum(axis=1)
    return np.concatenate([(squares - 2 * x[i : i + 4096] @ centers.T).argmin(axis=1) for i in range(0, len(x), 4096)])


@dataclass
class VectorIndex:
    """Coarse centers and codewords; subspaces are slices of the dimensions."""

    centers: np.ndarray
    subspaces: list[slice]
    codewords: list[np.ndarray]

    def probes(self, x: np.ndarray) -> np.ndarray:
        """The nearest centers of each vector, nearest first."""
        k = min(PROBES, len(self.centers))
        far = (self.centers**2).sum(axis=1) - 2 * x @ self.centers.T
        near = np.argpartition(far, k - 1, axis=1)[:, :k]
        return np.take_along_axis(near, np.take_along_axis(far, near, axis=1).argsort(axis=1), axis=1)

    def encode(self, x: np.ndarray, center: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of what is left of each vector after its center, and the length of what they miss."""
        left = x - center
        codes = np.column_stack([nearest(left[:, s], w) for s, w in zip(self.subspaces, self.codewords, strict=True)])
        coded = np.hstack([w[codes[:, i]] for i, w in enumerate(self.codewords)])
        return codes, np.linalg.norm(left - coded, axis=1)

    def estimates(self, queries: np.ndarray, center: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Cosines of exact queries with coded vectors, from one table per subspace."""
        total = np.repeat((queries @ center)[:, None], len(codes), axis=1)
        for i, (s, w) in enumerate(zip(self.subspaces, self.codewords, strict=True)):
            total += (queries[:, s] @ w.T)[:, codes[:, i]]
        return total


def fit(classes: DataFrame, lists: int, seed: int = 1) -> VectorIndex:
    """Fit the index to a sample of SAMPLE_PER_LIST vectors per list, chosen by hash."""
    size = max(LEAST_SAMPLE, SAMPLE_PER_LIST * lists)
    rows = classes.select("vector", F.xxhash64("vector").alias("h")).orderBy("h").limit(size).collect()
    x, random = unit(np.array([r.vector for r in rows])), np.random.default_rng(seed)
    centers = means(x, lists, random)
    left = x - centers[nearest(x, centers)]
    cuts = np.linspace(0, x.shape[1], min(SUBSPACES, x.shape[1]) + 1).astype(int)
    subspaces = [slice(a, b) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    return VectorIndex(centers, subspaces, [means(left[:, s], CODEWORDS, random) for s in subspaces])


def join_groups(groups: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the groups of linked rows; each group is named by its smallest row."""
    while True:
        x, y = groups[a], groups[b]
        if (x == y).all():
            return groups
        np.minimum.at(groups, np.maximum(x, y), np.minimum(x, y))
        while not (groups == (up := groups[groups])).all():
            groups = up


def place(classes: DataFrame, index: VectorIndex) -> DataFrame:
    """A row for each list that a vector probes; `home` marks the one that it lies in."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part = batch.slice(at, 2000)
                vectors = part.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, -1)
                near = index.probes(unit(vectors))
                n, k = near.shape
                again = np.repeat(np.arange(n), k)
                columns = [part.column(c).take(pa.array(again)) for c in ("label", "row", "n", "vector")]
                home = pa.array(np.arange(n * k) % k == 0)
                probes = pa.array(list(near.astype(np.int32)[again]), pa.list_(pa.int32()))
                arrays = [columns[0], pa.array(near.ravel().astype(np.int32)), home, *columns[1:], probes]
                yield pa.RecordBatch.from_arrays(arrays, names=["label", "list", "home", "row", "n", "vector", "probes"])

    return classes.select("label", "row", "n", "vector").mapInArrow(run, PLACED)


def compare(placed: DataFrame, index: VectorIndex, least: float) -> DataFrame:
    """For each vector and block: how many vectors it is linked with, and the smallest row of its group there."""

    def run(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches).combine_chunks()
        rows, n, member, query = (table.column(c).to_numpy() for c in ("row", "n", "member", "query"))
        x = unit(table.column("vector").combine_chunks().flatten().to_numpy().reshape(len(rows), -1))
        probes = table.column("probes").combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
        members, queries = np.flatnonzero(member), np.flatnonzero(query)
        if not len(members) or not len(queries):
            return
        order = np.argsort(rows, kind="stable")
        rank = np.empty(len(rows), np.int64)
        # A block's row may come as a member and as a query: both are one node.
        rank[order] = np.searchsorted(rows[order], rows[order])
        center = index.centers[key[1].as_py()]
        codes, missed = index.encode(x[members], center)
        links, groups = np.zeros(len(rows), np.int64), np.arange(len(rows))
        size = max(1, STEP // len(members))
        for at in range(0, len(queries), size):
            q = queries[at : at + size]
            near = index.estimates(x[q], center, codes) + missed >= least - 1e-9
            a, b = np.nonzero(near & (rows[q][:, None] != rows[members]))
            a, b = q[a], members[b]
            exact = np.einsum("ij,ij->i", x[a], x[b]) >= least
            a, b = a[exact], b[exact]
            np.add.at(links, rank[a], n[b])
            # A member that doesn't probe the query's own list learns of the link here.
            unseen = ~(probes[b] == probes[a][:, :1]).any(axis=1)
            np.add.at(links, rank[b[unseen]], n[a[unseen]])
            groups = join_groups(groups, rank[a], rank[b])
        found = np.flatnonzero((links > 0) | (groups != np.arange(len(rows))))
        ranked = rows[order]
        arrays = [ranked[found], links[found], ranked[groups[found]]]
        yield pa.RecordBatch.from_arrays([pa.array(v) for v in arrays], names=["row", "links", "root"])

    return placed.groupBy("label", "list", "member_block", "query_block").applyInArrow(run, FOUND)


def in_blocks(placed: DataFrame, scratch: Scratch) -> DataFrame:
    """Cut long lists into blocks: each block of members meets each block of queries."""
    sizes = placed.groupBy("label", "list").agg(
        F.ceil(F.sum(F.col("home").cast("int")) / BLOCK_MEMBERS).cast("int").alias("members"),
        F.ceil(F.count("*") / BLOCK_QUERIES).cast("int").alias("queries"),
    )
    sizes = scratch.store(sizes.where("members > 0"))
    rows = placed.join(sizes, ["label", "list"])
    own = lambda column, salt: F.pmod(F.xxhash64("row", F.lit(salt)), F.col(column)).cast("int")
    every = lambda column: F.sequence(F.lit(0), F.col(column) - 1)
    block = lambda m, q, member, query: F.struct(
        m.alias("member_block"), q.alias("query_block"), F.lit(member).alias("member"), F.lit(query).alias("query")
    )
    # A row that is a member and a query of one block comes there once.
    as_query = F.transform(
        every("members"),
        lambda m: F.struct(
            m.alias("member_block"),
            own("queries", 2).alias("query_block"),
            (F.col("home") & (m == own("members", 1))).alias("member"),
            F.lit(True).alias("query"),
        ),
    )
    as_member = F.transform(
        F.filter(every("queries"), lambda q: F.col("home") & (q != own("queries", 2))), lambda q: block(own("members", 1), q, True, False)
    )
    return rows.withColumn("block", F.explode(F.concat(as_query, as_member))).select(
        "label", "list", "row", "n", "vector", "probes", "block.*"
    )


def near_vectors(vectors: DataFrame, scratch: Scratch, least: float = LEAST_COSINE) -> DataFrame:
    """Number of links and group of each vector.

    `vectors` has row (unique), vec_id, embedding and label, from a source that
    gives the same rows again. Two vectors of one label are linked if their
    cosine is at least `least`. Vectors without a label, of length zero, with
    NULL or non-finite parts, or with another number of dimensions than most
    are linked with nothing. Returns row, vec_id, n_links and component_id, the
    smallest vec_id of all that can be reached by links; NULL ids don't count.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    good = F.col("label").isNotNull() & (F.size("embedding") > 0) & ~bad & F.exists("embedding", lambda x: x != 0)
    usable = vectors.where(F.coalesce(good, F.lit(False)))
    sizes = usable.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    none = vectors.select("row", "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    if sizes is None:
        return none
    usable = usable.where(F.size("embedding") == sizes["size"])
    # -0.0 and 0.0 are one number.
    vector = F.transform("embedding", lambda x: x.cast("float") + F.lit(0.0).cast("float"))
    usable = usable.select("row", "vec_id", F.col("label").cast("int").alias("label"), vector.alias("vector"))
    usable = usable.withColumn("class", F.concat_ws(":", "label", F.xxhash64("vector"), F.xxhash64(F.lit(1), "vector")))
    classes = usable.groupBy("class").agg(
        F.min("row").alias("row"), F.min("vec_id").alias("first_id"), F.count("*").alias("n"), F.first("label").alias("label"), F.first("vector").alias("vector")
    )
    classes = scratch.store(classes)
    index = fit(classes, 1 << max(0, int(np.log2(max(1, classes.count())) / 2 - 1)))
    found = scratch.store(compare(in_blocks(scratch.store(place(classes, index)), scratch), index, least))
    groups = components(found.select(F.col("row").alias("a"), F.col("root").alias("b")), scratch)

    links = found.groupBy("row").agg(F.sum("links").alias("links"))
    named = classes.drop("vector").join(links, "row", "left").join(groups, F.col("row") == F.col("node"), "left")
    named = scratch.store(
        named.select("class", "first_id", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("root", "row").alias("root"))
    )
    least_ids = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = named.join(least_ids, "root").select("class", "n_links", "component_id")
    linked = usable.select("row", "vec_id", "class").join(named, "class").select("row", "vec_id", "n_links", "component_id")
    return none.join(usable.select("row"), "row", "left_anti").unionByName(linked)


def grouped_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and group of every embedding, and whether it is the one to keep of its group."""
    vectors = read_table(spark, root, "embeddings").withColumn("row", F.monotonically_increasing_id())
    found = near_vectors(vectors, Scratch(spark, "vectors"))
    return found.drop("row").withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
