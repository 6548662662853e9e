"""The trie of shared openings of conversations, packed in double arrays.

Conversations that start with the same turns share a path from the root. Each
node says how many conversations go through it, and how much text one would
save by storing it once.

Prefixes with few turns below them are whole subtrees, packed by shards into
double arrays: node s has its child by turn c in cell BASE[s] + c, if CHECK
there says s. Nodes with more turns below them, such as the root or a greeting
that many conversations share, are upper nodes: no task ever holds what lies
below one. Their numbers are summed from the shards over the whole table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placesync.llm.batches import Scratch

# Turns in one shard, about; a prefix with more turns below it becomes an upper node.
SHARD_TURNS = 4096
# Free cells that are tried for a family of children before it goes to the end.
TRIED_CELLS = 64
KEY, PARENT = ["k1", "k2"], ["p1", "p2"]
NODES = """conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long,
    saved_tokens long, ends_sha256 string, top boolean, p1 long, p2 long"""
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
NO_ENDS = hashlib.sha256(b"").hexdigest()


class DoubleArray:
    """BASE and CHECK over dense symbols; node 0 is the root."""

    def __init__(self, symbols: int):
        self.symbols = symbols
        self.base, self.check = np.zeros(1, np.int64), np.zeros(1, np.int64)

    def _free(self, n: int) -> np.ndarray:
        """The first `n` free cells, after making room where they don't suffice."""
        free = np.flatnonzero(self.check < 0)
        if len(free) < n:
            more = max(n, len(self.check) // 2)
            free = np.append(free, np.arange(len(self.check), len(self.check) + more))
            self.base = np.append(self.base, np.zeros(more, np.int64))
            self.check = np.append(self.check, np.full(more, -1))
        return free[:n]

    def add(self, parents: np.ndarray, symbols: np.ndarray) -> None:
        """Give each parent, which has no children yet, a child for each of its distinct symbols."""
        pairs = np.unique(parents * self.symbols + symbols)
        parents, symbols = pairs // self.symbols, pairs % self.symbols
        starts = np.flatnonzero(np.diff(parents, prepend=-1))
        sizes = np.diff(starts, append=len(parents))
        for at, n in zip(starts[sizes > 1].tolist(), sizes[sizes > 1].tolist(), strict=True):
            family = symbols[at : at + n] - symbols[at]
            free = self._free(TRIED_CELLS)
            tried = free[free + family[-1] < len(self.check)]
            fits = (self.check[tried[:, None] + family] < 0).all(axis=1)
            if fits.any():
                first = tried[fits.argmax()]
            else:
                first = len(self.check)
                self.base = np.append(self.base, np.zeros(family[-1] + 1, np.int64))
                self.check = np.append(self.check, np.full(family[-1] + 1, -1))
            self.base[parents[at]] = first - symbols[at]
            self.check[first + family] = parents[at]
        alone = starts[sizes == 1]
        cells = self._free(len(alone))
        self.base[parents[alone]] = cells - symbols[alone]
        self.check[cells] = parents[alone]

    def child(self, nodes: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """The child of each node by a symbol, -1 where there is none."""
        cells = self.base[nodes] + symbols
        inside = (cells > 0) & (cells < len(self.check))
        return np.where(inside & (self.check[np.where(inside, cells, 0)] == nodes), cells, -1)


def dense(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, int]:
    """Number pairs from 0 on, equal ones alike; also how many numbers there are."""
    order = np.lexsort((second, first))
    new = (np.diff(first[order], prepend=first[order[:1]]) != 0) | (np.diff(second[order], prepend=second[order[:1]]) != 0)
    out = np.empty(len(first), np.int64)
    out[order] = np.cumsum(new)
    return out, int(new.sum()) + 1


def shard_nodes(table: pa.Table) -> pa.Table:
    """All nodes of the subtrees in one shard."""
    order = np.lexsort((table.column("depth").to_numpy(), table.column("conv_id").to_numpy()))
    rows = {c: table.column(c).to_numpy()[order] for c in table.column_names}
    conv, n = rows["conv_id"], table.num_rows
    starts = np.append(0, np.flatnonzero(np.diff(conv)) + 1)
    lengths = np.diff(starts, append=n)
    # A subtree's top is told apart by its whole prefix, what follows by the turn alone.
    is_top = np.zeros(n, bool)
    is_top[starts] = True
    symbol, symbols = dense(*(np.where(is_top, rows[k], rows[t]) for k, t in (("k1", "t1"), ("k2", "t2"))))

    trie, node, level = DoubleArray(symbols), np.zeros(n, np.int64), []
    for step in range(int(lengths.max())):
        at = starts[lengths > step] + step
        above = node[at - 1] if step else np.zeros(len(at), np.int64)
        trie.add(above, symbol[at])
        node[at] = trie.child(above, symbol[at])
        level.append(np.unique(node[at]))

    cells, parent = len(trie.check), trie.check
    count = np.bincount(node, minlength=cells)
    least = np.full(cells, np.iinfo(np.int64).max)
    np.minimum.at(least, node, conv)
    first = np.zeros(cells, np.int64)
    first[node] = np.arange(n)
    used = np.concatenate(level)
    children = np.bincount(parent[used], minlength=cells)
    leaves = (children == 0).astype(np.int64)
    saved = (count - 1) * rows["chars"][first]
    for nodes in reversed(level[1:]):
        np.add.at(leaves, parent[nodes], leaves[nodes])
        np.add.at(saved, parent[nodes], saved[nodes])

    last = starts + lengths - 1
    last = last[np.lexsort((conv[last], node[last]))]
    cuts = np.flatnonzero(np.diff(node[last], prepend=-1))[1:]
    ends = {int(node[x[0]]): hashlib.sha256(",".join(map(str, conv[x].tolist())).encode()).hexdigest() for x in np.split(last, cuts)}
    top = parent[used] == 0
    at = first[used]
    columns = [
        least[used],
        rows["depth"][at],
        pa.array(least[parent[used]], mask=top),
        count[used],
        children[used],
        leaves[used],
        saved[used],
        [ends.get(i, NO_ENDS) for i in used.tolist()],
        top,
        rows["p1"][at],
        rows["p2"][at],
    ]
    names = [x.split()[0] for x in NODES.split(",")]
    return pa.table([pa.array(c) for c in columns], names=names)


def prefixes(turns: DataFrame) -> DataFrame:
    """Each turn with its depth, and the hashes of its conversation up to it (k), without it (p), and of itself (t)."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    hashed = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        F.xxhash64(F.lit(1), role, text).alias("t1"),
        F.xxhash64(F.lit(2), text, role).alias("t2"),
        F.char_length(text).cast("long").alias("chars"),
    )
    whole = Window.partitionBy("conv_id")
    order = whole.orderBy(F.asc_nulls_first("turn"), "t1", "t2")
    placed = hashed.withColumn("depth", F.row_number().over(order).cast("long"))
    up_to = whole.orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    # The depth is hashed in, so that the same turns in another order differ.
    keys = {k: F.bit_xor(F.xxhash64("depth", t)).over(up_to) for k, t in (("k1", "t1"), ("k2", "t2"))}
    before = {p: F.lag(k, 1, 0).over(whole.orderBy("depth")) for p, k in (("p1", "k1"), ("p2", "k2"))}
    below = F.count("*").over(whole) - F.col("depth") + 1
    return placed.withColumns(keys).withColumns({**before, "below": below}).drop("turn")


def ends_hashes(ends: DataFrame) -> DataFrame:
    """SHA-256 of each key's conversation ids, which stream through in ascending order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, digest = None, None
        row = lambda: pa.RecordBatch.from_pylist([{"k1": key[0], "k2": key[1], "ends_sha256": digest.hexdigest()}])
        for batch in batches:
            k1, k2, conv = (batch.column(c).to_numpy() for c in ("k1", "k2", "conv_id"))
            if not len(conv):
                continue
            cuts = np.flatnonzero((np.diff(k1) != 0) | (np.diff(k2) != 0)) + 1
            for at, ids in zip([0, *cuts.tolist()], np.split(conv, cuts), strict=True):
                joined = ",".join(map(str, ids.tolist())).encode()
                if key == (int(k1[at]), int(k2[at])):
                    digest.update(b"," + joined)
                    continue
                if key:
                    yield row()
                key, digest = (int(k1[at]), int(k2[at])), hashlib.sha256(joined)
        if key:
            yield row()

    dealt = ends.select(*KEY, "conv_id").repartition(*KEY).sortWithinPartitions(*KEY, "conv_id")
    return dealt.mapInArrow(run, "k1 long, k2 long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame, scratch: Scratch, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per distinct opening of the conversations, from the empty one (depth 0) on.

    `turns` has conv_id, turn, role and text; `conversations` has every
    conv_id, also of those without a turn. Turns are ordered by turn, NULL
    first; equal numbers are put in a fixed order. NULL role or text counts as
    empty, a NULL conv_id takes no part, repeated rows are turns of their own,
    and other columns are ignored. Without conversations there are no nodes.

    conv_id is the smallest conversation that starts so, which names the node
    together with its depth; parent_conv_id is that of the node above. n_convs
    counts the conversations, n_children the openings that are one turn longer,
    n_leaves the openings below that nothing goes on from, and saved_tokens the
    characters saved by storing each turn below, and this one, once.
    ends_sha256 is the hash of the ascending ids of the conversations that end
    here.
    """
    steps = scratch.store(prefixes(turns))
    shards = max(1, -(-steps.count() // shard_turns))
    sizes = steps.groupBy(*KEY, *PARENT, "depth").agg(
        F.sum("below").alias("turns"), F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.first("chars").alias("chars")
    )
    upper = scratch.store(sizes.where(F.col("turns") > shard_turns).drop("turns"))

    # What lies below the upper nodes goes to the shard of its subtree's top.
    marked = steps.join(upper.select(*KEY, F.lit(True).alias("upper")), KEY, "left")
    first = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    top = F.first(F.when(F.col("upper").isNull(), F.col("k1")), ignorenulls=True).over(first)
    lower = marked.withColumn("top", top).where("upper is null").withColumn("shard", F.pmod(F.xxhash64("top"), F.lit(shards)))
    packed = lower.select("shard", "conv_id", "depth", *KEY, *PARENT, "t1", "t2", "chars").groupBy("shard")
    nodes = scratch.store(packed.applyInArrow(shard_nodes, NODES))

    # Everything that hangs on an upper node or the root: tops of subtrees, and upper nodes.
    tops = nodes.where("top")
    links = tops.select("conv_id", "depth", *PARENT, "n_leaves", "saved_tokens")
    children = links.select(*PARENT).unionByName(upper.select(*PARENT)).groupBy(*PARENT).agg(F.count("*").alias("n_children"))
    children = children.select(F.col("p1").alias("k1"), F.col("p2").alias("k2"), "n_children")
    upper = upper.join(children, KEY, "left").fillna(0, ["n_children"])
    own = upper.select(
        "conv_id", "depth", *PARENT, (F.col("n_children") == 0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens")
    )
    links = scratch.store(links.unionByName(own))

    # A node's smallest conversation carries its numbers up to all upper nodes above it.
    path = steps.join(upper.select(*KEY), KEY, "left_semi").join(links.select("conv_id"), "conv_id", "left_semi")
    carried = links.select("conv_id", "depth", "n_leaves", "saved_tokens").unionByName(path.select("conv_id", "depth", *KEY), allowMissingColumns=True)
    upwards = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rangeBetween(Window.unboundedPreceding, 0)
    sums = {c: F.sum(c).over(upwards) for c in ("n_leaves", "saved_tokens")}
    sums = carried.withColumns(sums).where("k1 is not null").groupBy(*KEY).agg(*[F.sum(c).alias(c) for c in sums])

    known = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id is not null").distinct()
    ended = steps.where("below = 1").join(upper.select(*KEY), KEY, "left_semi").select("conv_id", *KEY)
    silent = known.join(steps.select("conv_id"), "conv_id", "left_anti").select("conv_id", F.lit(0).cast("long").alias("k1"), F.lit(0).cast("long").alias("k2"))
    ends = scratch.store(ends_hashes(ended.unionByName(silent)))

    all_links = links.agg(
        F.count_if(F.col("depth") == 1).alias("n_children"),
        F.coalesce(F.nullif(F.sum("n_leaves"), F.lit(0)), F.lit(1)).alias("n_leaves"),
        F.coalesce(F.sum("saved_tokens"), F.lit(0)).alias("saved_tokens"),
    )
    everyone = steps.select("conv_id").unionByName(known).distinct().agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
    root = everyone.where("n_convs > 0").join(F.broadcast(all_links)).select(
        "*", F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("k1"), F.lit(0).cast("long").alias("k2"), F.lit(None).cast("long").alias("p1"), F.lit(None).cast("long").alias("p2")
    )
    above = upper.drop("chars").join(sums, KEY)
    above = scratch.store(above.unionByName(root).join(ends, KEY, "left").fillna(NO_ENDS, ["ends_sha256"]))
    parents = above.select(F.col("k1").alias("p1"), F.col("k2").alias("p2"), F.col("conv_id").alias("parent_conv_id"))
    linked = above.drop(*KEY).unionByName(tops.drop("top", "parent_conv_id")).join(parents, PARENT, "left")
    return linked.select(*COLUMNS).unionByName(nodes.where("not top").select(*COLUMNS))
