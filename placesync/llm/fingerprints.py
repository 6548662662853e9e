"""Fingerprints of documents from closed syncmers of their words.

A run of WINDOW words is an anchor if the smallest hash of its inner word pairs
stands at its start or end. Whether it is one depends on its own words alone,
so an edit elsewhere in the text leaves it, and equal passages have equal
anchors wherever they stand. Passages that two texts share are found by the
positions of their common anchors; the smallest anchor hashes are a short
fingerprint to compare whole texts by.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from placesync.llm.batches import Scratch
from placesync.operators.ids import key_buckets
from placesync.tables import read_table

# Words of an anchor; its inner parts are pairs of words.
WINDOW = 5
# Anchor hashes in a fingerprint.
SIZE = 64
# Documents that are put in order together.
BUCKET_ROWS = 1000


def with_pairs(df: DataFrame, text: str, column: str) -> DataFrame:
    """Add hashes of the text's words and of its word pairs, for `anchors`."""
    words = F.filter(F.split(F.col(text), r"\s+"), lambda w: w != "")
    df = df.withColumn(f"{column}_words", F.transform(words, lambda w: F.xxhash64(w)))
    one = F.col(f"{column}_words")
    after = F.slice(one, 2, F.greatest(F.size(one) - 1, F.lit(0)))
    pairs = F.zip_with(F.slice(one, 1, F.size(after)), after, lambda a, b: F.xxhash64(a, b))
    return df.withColumn(f"{column}_pairs", pairs)


def anchors(column: str) -> Column:
    """Position (in words, from 0), length in words and hash of each anchor, after `with_pairs`.

    A text in which no run of words is one has each of its words as an anchor.
    """
    words, pairs = F.col(f"{column}_words"), F.col(f"{column}_pairs")
    last = WINDOW - 2
    starts = F.slice(pairs, 1, F.greatest(F.size(pairs) - last, F.lit(0)))
    # Both ends against the least of what lies between.
    between = lambda i: F.least(*[pairs[i + j] for j in range(1, last)])
    found = F.transform(
        starts,
        lambda x, i: F.when(
            F.least(x, pairs[i + last]) <= between(i), F.struct(i.alias("position"), F.lit(WINDOW).alias("words"), F.xxhash64(x, pairs[i + 2], pairs[i + last]).alias("hash"))
        ),
    )
    single = F.transform(words, lambda w, i: F.struct(i.alias("position"), F.lit(1).alias("words"), w.alias("hash")))
    # The list in a list lets the runs be computed once.
    runs = F.array(F.filter(found, lambda a: a.isNotNull()))
    return F.transform(runs, lambda a: F.when(F.size(a) > 0, a).otherwise(single))[0]


def with_anchors(df: DataFrame, text: str, column: str) -> DataFrame:
    """Add all anchors of each whole text, in order; empty without words."""
    return with_pairs(df, text, "__f").withColumn(column, anchors("__f")).drop("__f_words", "__f_pairs")


def digest(column: str) -> Column:
    """The smallest hashes of some anchors, in order."""
    return F.slice(F.array_sort(F.array_distinct(F.transform(column, lambda a: a["hash"]))), 1, SIZE)


def with_fingerprint(df: DataFrame, text: str, column: str) -> DataFrame:
    """Add the fingerprint of each whole text: its smallest anchor hashes, in order; empty without words."""
    return with_anchors(df, text, "__anchors").withColumn(column, digest("__anchors")).drop("__anchors")


def once(value: Column, then: Callable[[Column], Column]) -> Column:
    """`then` of a value that is computed once, however often `then` uses it."""
    return F.transform(F.array(value), then)[0]


def starts(items: Column, new: Callable[[Column, Column], Column]) -> Column:
    """Where runs of items start: at the first, and at each that is `new` after the one before it."""
    found = F.transform(items, lambda x, i: F.when((i == 0) | new(F.get(items, i - 1), x), i))
    return F.filter(found, lambda i: i.isNotNull())


def shared_passages(a: str, b: str) -> Column:
    """Passages that two texts share, by their anchors: position in `a`, position in `b` (`other`) and length in words.

    An anchor that a text has several times is matched in order, the first with
    the first. Matches at the same distance that touch or overlap are one passage.
    """
    side = lambda column, i: F.transform(
        column, lambda x: F.struct(x["hash"].alias("hash"), F.lit(i).alias("side"), x["position"].alias("position"), x["words"].alias("words"))
    )

    def matches(items: Column) -> Column:
        def pairs(runs: Column) -> Column:
            def pair(at: Column, k: Column) -> Column:
                other = F.get(runs, k + 1)
                n = F.least(other - at, F.coalesce(F.get(runs, k + 2), F.size(items)) - other)
                match = lambda j: F.struct(
                    F.get(items, at + j)["position"].alias("position"),
                    F.get(items, other + j)["position"].alias("other"),
                    F.get(items, at)["words"].alias("words"),
                )
                same = (F.get(items, at)["side"] == 0) & (F.get(items, at)["hash"] == F.get(items, other)["hash"])
                return F.when(same, F.transform(F.sequence(F.lit(0), n - 1), match))

            return F.sort_array(F.flatten(F.filter(F.transform(runs, pair), lambda x: x.isNotNull())))

        return once(starts(items, lambda x, y: (x["hash"] != y["hash"]) | (x["side"] != y["side"])), pairs)

    def passages(found: Column) -> Column:
        def passage(runs: Column) -> Column:
            def join(at: Column, k: Column) -> Column:
                first, last = F.get(found, at), F.get(found, F.coalesce(F.get(runs, k + 1), F.size(found)) - 1)
                words = last["position"] - first["position"] + last["words"]
                return F.struct(first["position"].alias("position"), first["other"].alias("other"), words.alias("words"))

            return F.transform(runs, join)

        apart = lambda x, y: (y["position"] - x["position"] > x["words"]) | (y["position"] - x["position"] != y["other"] - x["other"])
        return once(starts(found, apart), passage)

    return once(once(F.sort_array(F.concat(side(a, 0), side(b, 1))), matches), passages)


def likeness(a: str, b: str) -> Column:
    """Share of common anchors among the smallest of two fingerprints; two empty ones are alike."""
    least = F.slice(F.array_sort(F.array_union(a, b)), 1, SIZE)
    both = F.array_intersect(F.array_intersect(a, b), least)
    return F.when(F.size(least) == 0, F.lit(1.0)).otherwise(F.size(both) / F.size(least))


def as_text(column: str) -> Column:
    return F.array_join(F.transform(column, lambda h: F.lower(F.lpad(F.hex(h), 16, "0"))), "")


def with_next(df: DataFrame, scratch: Scratch, key: str, columns: list[str]) -> DataFrame:
    """Add `next_<column>`: the values of the row with the next larger `key`, after the last that of the first.

    Rows are put in order in buckets of nearby keys, and the first row of a
    bucket also goes to the end of the one before. NULL keys come last. Rows
    with equal keys are in the order of a hash of `columns`.
    """
    known = df.where(F.col(key).isNotNull())
    known = key_buckets(known, key, known.count(), BUCKET_ROWS)
    df = known.unionByName(df.where(F.col(key).isNull()).withColumn("__bucket", F.lit(1 << 62)))
    firsts = df.groupBy("__bucket").agg(F.min(key).alias("__first"))
    # One row per bucket, whatever the rows hold.
    order = Window.orderBy("__bucket")
    before = F.coalesce(F.lag("__bucket").over(order), F.max("__bucket").over(Window.partitionBy()))
    firsts = scratch.store(firsts.select(F.col("__bucket"), "__first", before.alias("__before")))
    joined = df.join(firsts, "__bucket", "left")
    first = F.col(key).eqNullSafe(F.col("__first"))
    places = F.array(F.struct(F.col("__bucket").alias("b"), F.lit(0).alias("x")))
    places = F.when(first, F.concat(places, F.array(F.struct(F.col("__before").alias("b"), F.lit(1).alias("x"))))).otherwise(places)
    spread = joined.withColumn("__place", F.explode(places))
    order = Window.partitionBy("__place.b").orderBy("__place.x", F.col(key).asc_nulls_last(), F.xxhash64(*columns))
    found = spread.select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns])
    return found.where("__place.x = 0").drop("__bucket", "__first", "__before", "__place")


def fingerprinted_documents(spark: SparkSession, root: str) -> DataFrame:
    """All anchors of each document, and how well they tell an edited document from another one.

    The edit replaces the last quarter of a document by the start of the next.
    `kept` has the passages of the edited text that are in the document, `taken`
    those that are in the next one.
    """
    documents = read_table(spark, root, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    documents = with_next(documents, Scratch(spark, "fingerprints"), "doc_id", ["text"])
    length = F.char_length("text")
    quarter = F.floor(length / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), length - quarter), F.substring("next_text", F.lit(1), quarter))
    documents = documents.select("doc_id", length.cast("long").alias("n_chars"), "text", "next_text", edited.alias("edited"))
    for text, column in {"text": "anchors", "next_text": "next_anchors", "edited": "edited_anchors"}.items():
        documents = with_anchors(documents, text, column)
    documents = documents.withColumns({"print": digest("anchors"), "next_print": digest("next_anchors"), "edited_print": digest("edited_anchors")})
    return documents.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text("print").alias("fingerprint"),
        as_text("edited_print").alias("edited_fingerprint"),
        likeness("print", "edited_print").alias("near_edited"),
        likeness("print", "next_print").alias("near_next"),
        "anchors",
        shared_passages("edited_anchors", "anchors").alias("kept"),
        shared_passages("edited_anchors", "next_anchors").alias("taken"),
    )
