"""Web pages in WARC archives: writing them, and reading them back whole.

A page is a `response` record whose block is an HTTP answer in chunked transfer
framing. Blocks beyond a size are cut into segments: the first is the record
itself, the others are `continuation` records that name it as their origin.
A page whose payload is stored already is a `revisit` record without a body.

Reading groups continuation records by their origin, orders them by segment
number, checks the total length, and takes the payload out of its framing.
Records in one piece are never shuffled.
"""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placesync.llm.batches import Scratch, slices
from placesync.tables import read_table

# Longest block of one record, and length of a chunk in it.
SEGMENT_BYTES = 16 << 10
CHUNK_BYTES = 4 << 10
# An archive is closed when it has grown to this.
ARCHIVE_BYTES = 1 << 30
# Payloads from this length on are stored once.
REVISIT_BYTES = 1000

ARCHIVES = T.StructType([T.StructField("path", T.StringType()), T.StructField("records", T.LongType())])
RECORDS = T.StructType(
    [
        T.StructField("record_id", T.StringType()),
        T.StructField("record_type", T.StringType()),
        T.StructField("target_uri", T.StringType()),
        T.StructField("refers_to", T.StringType()),
        T.StructField("payload_digest", T.StringType()),
        T.StructField("payload_bytes", T.LongType()),
        T.StructField("payload", T.BinaryType()),
        T.StructField("error", T.StringType()),
    ]
)
SEGMENTS = T.StructType(
    [
        T.StructField("origin", T.StringType()),
        T.StructField("number", T.IntegerType()),
        T.StructField("total", T.LongType()),
        T.StructField("record_type", T.StringType()),
        T.StructField("target_uri", T.StringType()),
        T.StructField("payload_digest", T.StringType()),
        T.StructField("block", T.BinaryType()),
    ]
)


# Writing


def record(kind: str, fields: dict[str, object], block: bytes) -> bytes:
    """One record as a gzip member; fields that are None are left out."""
    head = [f"WARC-Type: {kind}", *(f"{k}: {v}" for k, v in fields.items() if v is not None), f"Content-Length: {len(block)}"]
    packer = zlib.compressobj(1, wbits=31)
    return packer.compress(("WARC/1.1\r\n" + "\r\n".join(head) + "\r\n\r\n").encode() + block + b"\r\n\r\n") + packer.flush()


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """The payload in chunked transfer framing."""
    parts = [payload[i : i + size] for i in range(0, len(payload), size)]
    return b"".join([x for p in parts for x in (b"%x\r\n" % len(p), p, b"\r\n")]) + b"0\r\n\r\n"


def page_records(
    record_id: str, url: str | None, payload: bytes | None, digest: str, length: int, refers_to: str | None, segment_bytes: int
) -> Iterator[bytes]:
    """The records of one page: a revisit, or a response with its continuations."""
    # A header field is one line.
    uri = re.sub(r"\s+", " ", url).strip() if url else None
    common = {"WARC-Date": "1970-01-01T00:00:00Z", "WARC-Target-URI": uri, "Content-Type": "application/http;msgtype=response"}
    status = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    own = {"WARC-Record-ID": f"<{record_id}>", **common, "WARC-Payload-Digest": f"sha1:{digest}"}
    if refers_to is not None:
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields = own | {"WARC-Profile": profile, "WARC-Refers-To": f"<{refers_to}>"}
        yield record("revisit", fields, status + b"Content-Length: %d\r\n\r\n" % length)
        return
    block = status + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload or b"")
    parts = [block[i : i + segment_bytes] for i in range(0, len(block), segment_bytes)]
    if len(parts) == 1:
        yield record("response", own, block)
        return
    yield record("response", own | {"WARC-Segment-Number": 1}, parts[0])
    for n, part in enumerate(parts[1:], 2):
        fields = {
            "WARC-Record-ID": f"<{record_id}/{n}>",
            **common,
            "WARC-Segment-Origin-ID": f"<{record_id}>",
            "WARC-Segment-Number": n,
            "WARC-Segment-Total-Length": len(block) if n == len(parts) else None,
        }
        yield record("continuation", fields, part)


def first_copies(pages: DataFrame, scratch: Scratch, least: int = REVISIT_BYTES) -> DataFrame:
    """Per payload that several pages share: the record of the page with the largest id.

    `pages` has record_id, page_id, digest and length. Only sums per payload
    are shuffled, so a payload of a third of all pages is no hot spot.
    """
    top = F.max(F.struct(F.col("page_id").isNotNull(), "page_id", "record_id"))["record_id"]
    shared = pages.where(F.col("length") >= least).groupBy("digest", "length").agg(F.count("*").alias("n"), top.alias("original"))
    return scratch.store(shared.where("n > 1").drop("n"))


def write_archives(
    pages: DataFrame,
    scratch: Scratch,
    page_id: str = "page_id",
    url: str = "url",
    payload: str = "html",
    segment_bytes: int = SEGMENT_BYTES,
) -> DataFrame:
    """Write a record per page to archives under the shared folder; returns their paths and record counts.

    Of pages with equal payloads of REVISIT_BYTES or more, the one with the
    largest id is stored and the others refer to it; of repeated rows with that
    id, one is stored. NULL payloads are empty; NULL ids come before all others.
    Other columns are left out. A task that is run again writes new files, and
    only those of the run that counts are returned.
    """
    source = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), F.col(payload).cast("binary").alias("payload"))
    source = source.withColumn("payload", F.coalesce("payload", F.lit(b""))).select(
        # The row's place keeps records of repeated ids apart.
        F.concat_ws(":", F.lit("urn:page"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.monotonically_increasing_id()).alias("record_id"),
        "page_id",
        "url",
        "payload",
        F.sha1("payload").alias("digest"),
        F.octet_length("payload").cast("long").alias("length"),
    )
    # Stored once, since another reading may number the rows in another way.
    source = scratch.store(source)
    originals = first_copies(source.drop("url", "payload"), scratch)
    rows = source.join(originals, ["digest", "length"], "left").select(
        "record_id",
        "url",
        F.when(F.col("original").isNull() | (F.col("original") == F.col("record_id")), F.col("payload")).alias("payload"),
        "digest",
        "length",
        F.when(F.col("original") != F.col("record_id"), F.col("original")).alias("refers_to"),
    )
    folder = scratch.folder("archives")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        system, root = fs.FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)
        out, path, written, records, files = None, "", 0, 0, []
        for batch in batches:
            for part in slices(batch, "payload"):
                for row in zip(*[c.to_pylist() for c in part.columns], strict=True):
                    if out is None:
                        path = f"{root}/part-{task.partitionId():05d}-{task.taskAttemptId()}-{len(files)}.warc.gz"
                        out = system.open_output_stream(path, compression=None)
                    for data in page_records(*row, segment_bytes):
                        out.write(data)
                        written += len(data)
                    records += 1
                    if written >= ARCHIVE_BYTES:
                        out.close()
                        files.append((path, records))
                        out, written, records = None, 0, 0
        if out is not None:
            out.close()
            files.append((path, records))
        yield pa.RecordBatch.from_pydict({"path": [f[0] for f in files], "records": pa.array([f[1] for f in files], pa.int64())})

    return scratch.store(rows.mapInArrow(run, ARCHIVES)).withColumn("path", F.concat(F.lit(_prefix(folder)), "path"))


def _prefix(folder: str) -> str:
    """What stands before the path in a folder's address, such as `file://`."""
    return folder[: len(folder) - len(fs.FileSystem.from_uri(folder)[1])]


# Reading


def records_of(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (by lower-case name) and block of each record of an archive."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:80]!r}")
        fields = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode(errors="replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        length = int(fields["content-length"])
        block = stream.read(length)
        if len(block) != length:
            raise ValueError(f"the archive ends inside record {fields.get('warc-record-id')}")
        yield fields, block


def http_payload(block: bytes) -> tuple[bytes | None, int | None, str | None]:
    """Payload of an HTTP answer, its declared length, and what is wrong with it."""
    head, found, body = block.partition(b"\r\n\r\n")
    if not found:
        return None, None, "no end of the HTTP header"
    if not re.search(rb"(?im)^transfer-encoding:.*\bchunked\b", head):
        length = re.search(rb"(?im)^content-length:\s*(\d+)", head)
        return body, int(length[1]) if length else None, None
    parts, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        size = re.match(rb"\s*([0-9A-Fa-f]+)\s*(;|$)", body[at:end]) if end >= 0 else None
        if not size:
            return None, None, "broken chunk"
        n = int(size[1], 16)
        if not n:
            payload = b"".join(parts)
            return payload, len(payload), None
        if body[end + 2 + n : end + 4 + n] != b"\r\n":
            return None, None, "broken chunk"
        parts.append(body[end + 2 : end + 2 + n])
        at = end + 4 + n


def _id(text: str | None) -> str | None:
    return text.strip("<>") if text else None


def _scan(archives: DataFrame, segmented: bool) -> DataFrame:
    """Records in one piece, ready to use, or those that are segments of others."""
    schema = SEGMENTS if segmented else RECORDS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for path in (p for b in batches for p in b.column(0).to_pylist()):
            system, name = fs.FileSystem.from_uri(path)
            with system.open_input_stream(name, compression=None) as raw, gzip.open(io.BufferedReader(raw)) as stream:
                for fields, block in records_of(stream):
                    get = fields.get
                    number = get("warc-segment-number")
                    if (number is not None) != segmented or get("warc-type") not in ("response", "revisit", "continuation"):
                        continue
                    own, uri, digest = _id(get("warc-record-id")), get("warc-target-uri"), get("warc-payload-digest")
                    if segmented:
                        total = get("warc-segment-total-length")
                        origin = _id(get("warc-segment-origin-id")) or own
                        rows.append((origin, int(number), int(total) if total else None, get("warc-type"), uri, digest, block))
                    else:
                        payload, length, error = http_payload(block)
                        if get("warc-type") == "revisit":
                            payload = None  # only the page it refers to has it
                        rows.append((own, get("warc-type"), uri, _id(get("warc-refers-to")), digest, length, payload, error))
                    size += len(block)
                    if size >= 8 << 20:
                        yield _batch(rows, schema)
                        rows, size = [], 0
        yield _batch(rows, schema)

    return archives.select("path").mapInArrow(run, schema)


ARROW = {"string": pa.string(), "int": pa.int32(), "bigint": pa.int64(), "binary": pa.binary()}


def _batch(rows: list[tuple], schema: T.StructType) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(schema)
    arrays = [pa.array(c, ARROW[f.dataType.simpleString()]) for c, f in zip(columns, schema, strict=True)]
    return pa.RecordBatch.from_arrays(arrays, names=schema.names)


def reassemble(segments: DataFrame) -> DataFrame:
    """Put segmented records together again, one row per origin record.

    A record that lacks a segment, or whose length isn't the announced total,
    has a NULL payload and says so in `error`.
    """
    first = F.col("number") == 1
    whole = segments.groupBy("origin").agg(
        F.max(F.when(first, F.col("record_type"))).alias("record_type"),
        F.max(F.when(first, F.col("target_uri"))).alias("target_uri"),
        F.max(F.when(first, F.col("payload_digest"))).alias("payload_digest"),
        F.max("total").alias("total"),
        F.sort_array(F.collect_list(F.struct("number", "block"))).alias("parts"),
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                origin, kind, uri, digest, total, parts = (c[row].as_py() for c in batch.columns)
                payload = length = None
                block = b"".join([p["block"] for p in parts])
                if [p["number"] for p in parts] != list(range(1, len(parts) + 1)):
                    error = "a segment is missing or repeated"
                elif total != len(block):
                    error = f"{len(block)} bytes of {total}"
                else:
                    payload, length, error = http_payload(block)
                yield _batch([(origin, kind, uri, None, digest, length, payload, error)], RECORDS)

    return whole.mapInArrow(run, RECORDS)


def read_archives(archives: DataFrame) -> DataFrame:
    """Records of the archives in column `path`, with payloads out of all framing.

    `payload_bytes` is the length of the full payload; a revisit has no payload
    of its own. `error` says why a payload is missing.
    """
    # A task per archive: the rows are only paths.
    spread = archives.select("path").repartition(max(1, archives.count()))
    return _scan(spread, segmented=False).unionByName(reassemble(_scan(spread, segmented=True)))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """How each web page is stored after a trip through the archives: length and digest of its payload, and which page holds it."""
    scratch = Scratch(spark, "warc")
    records = read_archives(write_archives(read_table(spark, root, "pages"), scratch))
    page = lambda column: F.split(column, ":")[2].try_cast("long")
    return records.select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        F.coalesce(F.sha1("payload"), F.regexp_replace("payload_digest", "^sha1:", "")).alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
        "error",
    )
