"""Groups of documents that share most of their word shingles, without losing a link.

Shingles have a global order, which is cut into fragments. Each fragment sees
its own part of every document, so what two documents share is counted
fragment by fragment and summed per pair. Four steps keep the work small:

1. A shingle of one document alone can't link it. Documents that share too
   few of their shingles with any other are done after one pass.
2. Documents with equal shingles count as one from here on.
3. Two linked documents share a shingle among the rarest few of each. Every
   document is first compared with one other of each such list; in a large
   group of copies this links nearly all of them.
4. Where a list still has documents of different groups, all pairs across the
   groups are compared. So every link counts, but links inside a group that
   is known already aren't looked for.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placesync.llm.batches import Scratch, give_back_memory, slices
from placesync.llm.components import components
from placesync.llm.words import SLICE_BYTES, mix, shingles
from placesync.tables import read_table

SHINGLE_WORDS, PERCENT = 5, 80
# Shingle hashes that one task handles.
FRAGMENT_BYTES = 12 << 20
# Lists that give a document its first partners.
FIRST_LISTS = 6
# Hashes before the one at hand that tell whether a pair has met already.
RECENT = 8
# Elements that one comparison step looks up.
STEP = 1 << 20
NO_ID = (1 << 63) - 1

# What a fragment gets of a block of documents: each hash with its document's place in the block.
# The block's documents are named in one fragment only.
NAMES = "rows array<long>, ids array<long>, totals array<int>"
SEGMENTS = f"fragment int, block long, owners binary, hashes binary, {NAMES}"
SHARED = f"{SEGMENTS}, counts binary"
DOCUMENTS = "row long, doc_id long, total int, common long, hashes binary, counts binary"
OVERLAPS = "a long, b long, total_a int, total_b int, overlap long"
# Documents of a block; their places fit into 16 bits.
BLOCK_ROWS = 1 << 16
# Shared hashes of a block, in bytes.
BLOCK_BYTES = 4 << 20


def fragment_of(hashes: np.ndarray, fragments: int) -> np.ndarray:
    """Fragments are ranges of the hashes' order."""
    where = (hashes >> np.uint64(32)) * np.uint64(fragments) >> np.uint64(32)
    return where.astype(np.min_scalar_type(fragments))


def blobs(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """The bytes of `values`, one item from each cut to the next."""
    return pa.array([values[a:b].tobytes() for a, b in itertools.pairwise(cuts.tolist())], pa.binary())


def numbers(column: pa.Array, kind: type) -> list[np.ndarray]:
    return [np.frombuffer(x.as_buffer(), kind) for x in column]


def dealt(rows: np.ndarray, ids: np.ndarray, totals: np.ndarray, sizes: np.ndarray, hashes: np.ndarray, fragments: int) -> pa.RecordBatch:
    """A block of documents as one row per fragment; `sizes` says how many of the hashes each document has."""
    where = fragment_of(hashes, fragments)
    order = np.argsort(where, kind="stable")
    cuts = np.searchsorted(where[order], np.arange(fragments + 1))
    owners = np.repeat(np.arange(len(rows), dtype=np.uint16), sizes)
    home = int(rows[0]) % fragments
    used = np.flatnonzero((np.diff(cuts) > 0) | (np.arange(fragments) == home))
    cuts = np.append(cuts[used], len(hashes))
    named = [[x if f == home else None for f in used] for x in (rows, ids, totals.astype(np.int32))]
    kinds = (pa.int64(), pa.int64(), pa.int32())
    return pa.RecordBatch.from_arrays(
        [
            pa.array(used, pa.int32()),
            pa.array(np.full(len(used), rows[0]), pa.int64()),
            blobs(owners[order], cuts),
            blobs(hashes[order], cuts),
            *[pa.array(x, pa.list_(kind)) for x, kind in zip(named, kinds, strict=True)],
        ],
        names=["fragment", "block", "owners", "hashes", "rows", "ids", "totals"],
    )


def segments(documents: DataFrame, fragments: int) -> DataFrame:
    """Shingle hashes of whole texts, by fragment. `documents` has row, doc_id and text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                for at in range(0, part.num_rows, BLOCK_ROWS):
                    block = part.slice(at, BLOCK_ROWS)
                    rows, ids = (block.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
                    hashes, starts = shingles(block.column(2), SHINGLE_WORDS)
                    totals = np.diff(starts)
                    yield dealt(rows, ids, totals, totals, hashes, fragments)
        give_back_memory()

    return documents.select("row", "doc_id", "text").mapInArrow(run, SEGMENTS)


def segments_again(documents: DataFrame, fragments: int) -> DataFrame:
    """The same for documents whose hashes are known."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in slices(batch, "hashes", BLOCK_BYTES):
                rows, ids, totals = (block.column(i).to_numpy(zero_copy_only=False) for i in (0, 1, 2))
                hashes = numbers(block.column(3), np.uint64)
                yield dealt(rows, ids, totals, np.fromiter(map(len, hashes), np.int64, len(hashes)), np.concatenate(hashes), fragments)
        give_back_memory()

    # In a fixed order, a task that runs again makes the same blocks.
    return documents.select("row", "doc_id", "total", "hashes").sortWithinPartitions("row").mapInArrow(run, SEGMENTS)


def find_shared(packed: DataFrame, counted: bool) -> DataFrame:
    """Leave only hashes that several documents have; `counts` says how many, if asked for."""

    def run(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        hashes = np.concatenate([x for b in batches for x in numbers(b.column(3), np.uint64)])
        order = np.argsort(hashes)
        ranked = hashes[order]
        first = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]])) if len(ranked) else np.zeros(0, np.int64)
        runs = np.diff(first, append=len(ranked))
        counts = np.empty(len(hashes), np.int32)
        counts[order] = np.repeat(runs, runs)
        begin = 0
        for b in batches:
            owners = numbers(b.column(2), np.uint16)
            ends = np.cumsum([0, *map(len, owners)])
            own, here = np.concatenate(owners), slice(begin, begin + int(ends[-1]))
            common = counts[here] > 1
            cuts = np.concatenate([[0], np.cumsum(common)])[ends]
            numbered = blobs(counts[here][common], cuts) if counted else pa.nulls(b.num_rows, pa.binary())
            found = [*b.columns[:2], blobs(own[common], cuts), blobs(hashes[here][common], cuts), *b.columns[4:], numbered]
            table = pa.RecordBatch.from_arrays(found, names=[*b.schema.names, "counts"])
            yield table.filter(pc.or_(pa.array(np.diff(cuts) > 0), b.column(4).is_valid()))
            begin = here.stop
        give_back_memory()

    return packed.groupBy("fragment").applyInArrow(run, SHARED)


def gather(shared: DataFrame, percent: int) -> DataFrame:
    """One row per document with its shared hashes in order; they are NULL if it shares too little to be linked."""

    def run(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, names = [], []
        for b in batches:
            known = b.column(7).null_count == 0
            counts = numbers(b.column(7), np.int32) if known else [None] * b.num_rows
            parts += zip(b.column(0).to_pylist(), numbers(b.column(2), np.uint16), numbers(b.column(3), np.uint64), counts, strict=True)
            names += [b.slice(i, 1) for i in np.flatnonzero(b.column(4).is_valid().to_numpy(zero_copy_only=False))]
        parts.sort(key=lambda p: p[0])
        rows, ids, totals = (names[0].column(i).flatten().to_numpy() for i in (4, 5, 6))
        owners = np.concatenate([p[1] for p in parts])
        order = np.argsort(owners, kind="stable")
        common = np.bincount(owners, minlength=len(rows))
        cuts = np.concatenate([[0], np.cumsum(common)])
        enough = pa.array((totals > 0) & (common * 100 >= totals.astype(np.int64) * percent))
        only = lambda at: pc.if_else(enough, blobs(np.concatenate([p[at] for p in parts])[order], cuts), pa.scalar(None, pa.binary()))
        counts = only(3) if parts[0][3] is not None else pa.nulls(len(rows), pa.binary())
        yield pa.RecordBatch.from_arrays(
            [*map(pa.array, (rows, ids, totals, common)), only(2), counts], names=["row", "doc_id", "total", "common", "hashes", "counts"]
        )
        give_back_memory()

    return shared.groupBy("block").applyInArrow(run, DOCUMENTS)


def rarest(documents: DataFrame, percent: int) -> DataFrame:
    """Add `prefix`: the document's rarest shared hashes, as many as any linked document must meet."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for total, hashes, counts in zip(
                batch.column(1).to_pylist(), numbers(batch.column(3), np.int64), numbers(batch.column(4), np.int32), strict=True
            ):
                n = len(hashes) + total * percent // -100 + 1
                found.append(hashes[np.lexsort((hashes, counts))[:n]])
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(found, pa.list_(pa.int64()))], names=["row", "total", "common", "prefix"])
        give_back_memory()

    rows = documents.select("row", "total", "common", "hashes", "counts")
    return rows.mapInArrow(run, "row long, total int, common long, prefix array<long>")


class HashSet:
    """A set of evenly spread 64-bit numbers that answers for many numbers at once."""

    def __init__(self, values: np.ndarray):
        self.values = np.append(np.sort(values), np.uint64(0))
        bits = max(1, int(len(values)).bit_length() + 1)
        self.shift = np.uint64(64 - bits)
        slots = np.arange(1 << bits, dtype=np.uint64) << self.shift
        self.starts = np.append(np.searchsorted(self.values[:-1], slots), len(values))

    def contains(self, wanted: np.ndarray) -> np.ndarray:
        found = np.zeros(len(wanted), bool)
        slot = (wanted >> self.shift).astype(np.int64)
        at, end = self.starts[slot], self.starts[slot + 1]
        left = np.flatnonzero(at < end)
        while len(left):
            hit = self.values[at[left]] == wanted[left]
            found[left[hit]] = True
            left = left[~hit]
            at[left] += 1
            left = left[at[left] < end[left]]
        return found


def by_fragment(documents: DataFrame, fragments: int) -> DataFrame:
    """Each document's shared hashes, one row per fragment that has some; `rest` counts those in other fragments."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = np.arange(fragments + 1)
        for batch in batches:
            for part in slices(batch, "hashes", BLOCK_BYTES):
                found = numbers(part.column(2), np.uint64)
                cuts = np.array([np.searchsorted(fragment_of(h, fragments), edges) for h in found])
                at, f = np.nonzero(np.diff(cuts, axis=1))
                pieces = [found[i][cuts[i, j] : cuts[i, j + 1]].tobytes() for i, j in zip(at.tolist(), f.tolist(), strict=True)]
                named = [part.column(i).take(pa.array(at)) for i in (0, 1)]
                rest = cuts[at, -1] - (cuts[at, f + 1] - cuts[at, f])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(f, pa.int32()), *named, pa.array(rest, pa.int64()), pa.array(pieces, pa.binary())],
                    names=["fragment", "row", "total", "rest", "hashes"],
                )
        give_back_memory()

    return documents.select("row", "total", "hashes").mapInArrow(run, "fragment int, row long, total int, rest long, hashes binary")


def overlaps(pairs: DataFrame, documents: DataFrame, fragments: int, percent: int) -> DataFrame:
    """Shared shingles of each pair (a, b): counted in each fragment, then summed.

    A fragment leaves out a pair that can't be linked even if all that is left
    of the two documents in other fragments were the same. So sums are exact
    for linked pairs, and too small or missing only for others.
    """
    partners = pairs.groupBy(F.col("a").alias("row")).agg(F.collect_list("b").alias("partners"))
    rows = by_fragment(documents, fragments).join(partners, "row", "left").select("fragment", "row", "total", "rest", "hashes", "partners")

    def run(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches).combine_chunks()
        rows, totals, rest = (table.column(c).to_numpy() for c in ("row", "total", "rest"))
        hashes = [np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("hashes")]
        sizes = np.fromiter(map(len, hashes), np.int64, len(hashes))
        hashes, starts = np.concatenate(hashes), np.concatenate([[0], np.cumsum(sizes)])
        own = mix(rows.astype(np.uint64))
        # A document and one of its hashes, as one number.
        known = HashSet(hashes + np.repeat(own, sizes) * np.uint64(3))
        ids, at = np.unique(rows, return_index=True)
        lists = table.column("partners").combine_chunks()
        owner = np.repeat(np.arange(len(rows)), np.asarray(lists.value_lengths().fill_null(0)))
        other = lists.flatten().to_numpy()
        place = np.minimum(np.searchsorted(ids, other), len(ids) - 1)
        here = ids[place] == other
        owner, place = owner[here], at[place[here]]
        ends = np.cumsum(sizes[owner])
        begin = 0
        while begin < len(owner):
            before = ends[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(ends, before + STEP)))
            a, b = owner[begin:end], place[begin:end]
            pair = np.repeat(np.arange(len(a)), sizes[a])
            inner = np.arange(len(pair)) - np.repeat(np.cumsum(sizes[a]) - sizes[a], sizes[a])
            found = known.contains(hashes[starts[a][pair] + inner] + own[b][pair] * np.uint64(3))
            both = np.bincount(pair[found], minlength=len(a))
            most = both + np.minimum(rest[a], rest[b])
            k = (both > 0) & (most * (100 + percent) >= (totals[a].astype(np.int64) + totals[b]) * percent)
            arrays = [rows[a][k], rows[b][k], totals[a][k], totals[b][k], both[k]]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in arrays], names=["a", "b", "total_a", "total_b", "overlap"])
            begin = end
        give_back_memory()

    counted = rows.groupBy("fragment").applyInArrow(run, OVERLAPS)
    return counted.groupBy("a", "b").agg(F.max("total_a").alias("total_a"), F.max("total_b").alias("total_b"), F.sum("overlap").alias("overlap"))


def linked(pairs: DataFrame, documents: DataFrame, fragments: int, percent: int) -> DataFrame:
    """The pairs that are similar enough."""
    found = overlaps(pairs.distinct(), documents, fragments, percent)
    return found.where(F.col("overlap") * 100 >= (F.col("total_a") + F.col("total_b") - F.col("overlap")) * percent).select("a", "b")


def fits(a: str, b: str, percent: int) -> Column:
    """Whether documents of `a` and `b` shingles can be linked at all."""
    return (F.col(a) * 100 >= F.col(b) * percent) & (F.col(b) * 100 >= F.col(a) * percent)


def within_reach(percent: int) -> Column:
    """Whether a shared hash can be the first that two linked documents share.

    All documents have their hashes in the same order, so the two can share no
    more than what either has from there on.
    """
    left = F.least(F.col("common") - F.col("place"), F.col("common_b") - F.col("place_b"))
    return left * (100 + percent) >= (F.col("total") + F.col("total_b")) * percent


def open_lists(lists: DataFrame, groups: DataFrame | None, scratch: Scratch) -> DataFrame:
    """Documents (row, total, common, root) by rare shingle h and its place, where they are of different groups."""
    rows = lists.select("row", "total", "common", "prefix", F.posexplode("prefix").alias("place", "h"), F.size("prefix").alias("size"))
    recent = F.slice("prefix", F.greatest(F.col("place") - RECENT + 1, F.lit(1)), F.least("place", F.lit(RECENT)))
    rows = rows.withColumn("recent", recent).drop("prefix")
    if groups is None:
        return rows.withColumn("root", F.col("row"))
    rows = scratch.store(rows.join(groups, F.col("row") == F.col("node"), "left").withColumn("root", F.coalesce("root", "row")).drop("node"))
    mixed = rows.groupBy("h").agg(F.min("root").alias("x"), F.max("root").alias("y")).where("x < y").select("h")
    return scratch.store(rows.join(mixed, "h"))


def groups_of(documents: DataFrame, scratch: Scratch, fragments: int, percent: int) -> DataFrame:
    """Groups of linked documents (node, root); `documents` has row, total, common, hashes and counts."""
    lists = scratch.store(rarest(documents, percent))
    # The longest of a document's lists reach farthest into its group.
    rows = open_lists(lists, None, scratch).where(F.col("place") >= F.col("size") - FIRST_LISTS)
    picked = rows.groupBy("h").agg(F.min_by(F.struct("row", "total"), F.xxhash64("row", "h")).alias("p"))
    picked = picked.select("h", F.col("p.row").alias("b"), F.col("p.total").alias("total_b"))
    pairs = rows.join(picked, "h").where(F.col("row") != F.col("b")).where(fits("total", "total_b", percent))
    links = scratch.store(linked(pairs.select(F.col("row").alias("a"), "b"), documents, fragments, percent))
    groups = scratch.store(components(links, scratch))

    rows = open_lists(lists, groups, scratch).select("h", "row", "total", "common", "place", "recent", "root")
    other = rows.select("h", F.col("row").alias("b"), *[F.col(c).alias(f"{c}_b") for c in ("total", "common", "place", "recent", "root")])
    across = rows.join(other, "h").where("root < root_b").where(fits("total", "total_b", percent)).where(within_reach(percent))
    # Pairs that share a hash before this one have met there.
    across = across.where(~F.arrays_overlap("recent", "recent_b")).select(F.col("row").alias("a"), "b")
    more = scratch.store(linked(across, documents, fragments, percent))
    return groups if more.isEmpty() else components(links.unionByName(more), scratch)


def similar_documents(documents: DataFrame, scratch: Scratch, percent: int = PERCENT) -> DataFrame:
    """The number of shingles and the group of each document.

    `documents` has row (unique), doc_id and text, from a source that gives the
    same rows again. Two documents are linked if they share at least `percent`
    of all shingles that either has. Returns row, doc_id, n_shingles and
    component_id, the smallest doc_id of all that can be reached by links.
    Documents without words are on their own. NULL ids come after all others.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    fragments = 1 + int(size * 1.25) // FRAGMENT_BYTES
    known = documents.withColumn("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)))
    found = scratch.store(gather(find_shared(segments(known, fragments), counted=False), percent).drop("counts"))

    # Equal sets of shingles make one class; its hashes are all shared, so they tell it.
    open_ = found.where(F.col("hashes").isNotNull())
    open_ = open_.withColumn("class", F.concat_ws(":", "total", "common", F.xxhash64("hashes"), F.xxhash64(F.lit(1), "hashes")))
    open_ = open_.withColumn("class", F.when(F.col("common") == F.col("total"), F.col("class")).otherwise(F.concat_ws(":", F.lit("row"), "row")))
    members = scratch.store(open_.select("row", "doc_id", "total", "class"))
    classes = scratch.store(members.groupBy("class").agg(F.min("row").alias("row"), F.min("doc_id").alias("first_id")))

    # Without the copies, fewer shingles are shared.
    single = open_.join(classes.select("row"), "row", "left_semi")
    size = single.agg(F.sum("common")).first()[0] or 0
    packed = segments_again(single, 1 + size * 8 // FRAGMENT_BYTES)
    near = scratch.store(gather(find_shared(packed, counted=True), percent).where(F.col("hashes").isNotNull()))
    left = near.agg(F.sum("common")).first()[0] or 0
    fragments = 1 + left * 8 // FRAGMENT_BYTES
    groups = groups_of(near, scratch, fragments, percent)

    roots = classes.join(groups, F.col("row") == F.col("node"), "left").withColumn("root", F.coalesce("root", "row"))
    roots = scratch.store(roots.select("class", "root", "first_id"))
    least = roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = roots.join(least, "root").select("class", "component_id")
    grouped = members.join(named, "class").select("row", "doc_id", "total", "component_id")
    alone = found.where(F.col("hashes").isNull()).select("row", "doc_id", "total", F.col("doc_id").alias("component_id"))
    real = lambda c: F.nullif(F.col(c), F.lit(NO_ID)).alias(c)
    return alone.unionByName(grouped).select("row", real("doc_id"), F.col("total").cast("long").alias("n_shingles"), real("component_id"))


def numbered(documents: DataFrame, row: str = "row") -> DataFrame:
    """Add a number to each row; another reading may number the rows in another way."""
    return documents.withColumn(row, F.monotonically_increasing_id())


def grouped_documents(spark: SparkSession, root: str) -> DataFrame:
    """Group of near copies that each document is in."""
    documents = numbered(read_table(spark, root, "documents").select("doc_id", "text"))
    return similar_documents(documents, Scratch(spark, "jaccard")).drop("row")


def distinct_documents(documents: DataFrame) -> DataFrame:
    """One document of each group of near copies, that with the smallest id, with all its columns."""
    scratch = Scratch(documents.sparkSession, "distinct")
    placed = scratch.store(numbered(documents, "__row"))
    found = scratch.store(similar_documents(placed.select(F.col("__row").alias("row"), "doc_id", "text"), scratch))
    many = found.where((F.col("doc_id") != F.col("component_id")) | F.col("doc_id").isNull() & F.col("component_id").isNotNull())
    # Rows that share the smallest id of their group: the first stays.
    same = found.where(F.col("doc_id") == F.col("component_id")).groupBy("component_id").agg(F.min("row").alias("row"), F.count("*").alias("n"))
    again = found.join(same.where("n > 1").withColumnRenamed("row", "first"), "component_id").where("doc_id = component_id and row > first")
    gone = scratch.store(many.select("row").unionByName(again.select("row")).withColumnRenamed("row", "__row"))
    return placed.join(gone, "__row", "left_anti").drop("__row")
