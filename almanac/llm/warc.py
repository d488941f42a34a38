"""Web archive (WARC) files, and audits that compare two replicas of them.

Every record is hashed where it is read.  The hashes of a file are gathered
over ranges of offsets, and those again over longer ranges, up to one root per
file (a Merkle tree).  An audit compares roots first and follows only the
branches that differ, down to the records.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.storage import fresh_folder, reliable_checkpoint

RANGE_BYTES = 1 << 16
FANOUT = 16
_END = "\r\n\r\n"


def write_warc(pages: DataFrame, folder: str, records_per_file: int = 4000) -> None:
    """Write ``url, html`` rows as resource records, in gzip files.  NULL counts as empty.
    ``page_id`` names the record, so that equal input gives equal files."""
    html, url = F.coalesce("html", F.lit("")), F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]+", " ")
    head = F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "), url, F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(html).cast("string"),
    )
    records = pages.select(F.concat(head, F.lit(_END), html).alias("record"))
    records.write.option("lineSep", _END).option("compression", "gzip").option("maxRecordsPerFile", records_per_file).text(folder)


def _plain(content: bytes) -> bytes:
    """A file's content, unpacked if it is in gzip format, as a whole or
    record by record.  From a damaged record on it stays packed."""
    parts = []
    while content.startswith(b"\x1f\x8b"):
        unpacker = zlib.decompressobj(31)
        try:
            parts.append(unpacker.decompress(content) + unpacker.flush())
        except zlib.error:
            break
        if not unpacker.eof:
            break
        content = unpacker.unused_data
    return b"".join([*parts, content])


def _records(content: bytes) -> Iterator[tuple[int, int, str, bytes]]:
    """``(offset, length, uri, record)``.  What can't be read as a record, up
    to the next one that can, comes as one record without a URI."""
    at = 0
    while at < len(content):
        head_end = content.find(b"\r\n\r\n", at)
        fields = {}
        if content.startswith(b"WARC/", at) and head_end >= 0:
            for line in content[at:head_end].split(b"\r\n")[1:]:
                name, _, value = line.partition(b":")
                fields[name.strip().lower()] = value.strip()
        size = fields.get(b"content-length", b"")
        end = head_end + 4 + int(size) + 4 if size.isdigit() else len(content) + 1
        if end > len(content) or content[end - 4 : end] != b"\r\n\r\n":
            following = content.find(b"\r\n\r\nWARC/", at)
            end, fields = len(content) if following < 0 else following + 4, {}
        yield at, end - at, fields.get(b"warc-target-uri", b"").decode("utf-8", "replace"), content[at:end]
        at = end


def read_record_hashes(spark: SparkSession, folder: str) -> DataFrame:
    """``file, offset, length, uri, sha256`` of every record of the files in
    ``folder``, plain or gzip.  Offsets count unpacked bytes.  Replicas share
    the names of their files; files that Spark wrote go by part number.
    One file is read at a time, so files should stay below a few hundred MB.  A
    record lost in the middle of a file moves all later ones."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = [(name, a, n, u, hashlib.sha256(r).hexdigest()) for a, n, u, r in _records(_plain(content.as_py()))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*found), (pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()))],
                    ["file", "offset", "length", "uri", "sha256"],
                ) if found else pa.RecordBatch.from_pydict({"file": pa.array([], pa.string()), "offset": pa.array([], pa.int64()), "length": pa.array([], pa.int64()), "uri": pa.array([], pa.string()), "sha256": pa.array([], pa.string())})

    name = F.regexp_replace(F.element_at(F.split("path", "/"), -1), r"-[0-9a-f]{8}-[0-9a-f-]{27}", "")
    files = spark.read.format("binaryFile").load(folder)
    return files.select(name.alias("file"), "content").mapInArrow(
        read, "file string, offset bigint, length bigint, uri string, sha256 string"
    )


def merkle_levels(records: DataFrame) -> list[DataFrame]:
    """Tables ``file, node, sha256``, from ranges of RANGE_BYTES up to one
    root per file.  A node gathers what its range holds: at most FANOUT nodes,
    or the records that start in it."""

    def gathered(rows: DataFrame, node: str, order: str) -> DataFrame:
        listed = F.array_sort(F.collect_list(F.struct(order, "sha256")))
        text = F.array_join(F.transform(listed, lambda x: F.concat_ws(":", x[order], x["sha256"])), ",")
        return rows.groupBy("file", F.expr(node).alias("node")).agg(F.sha2(text, 256).alias("sha256"))

    spark = records.sparkSession
    folder = fresh_folder(spark, "merkle")
    levels, top = [], None
    while top != 0:
        rows = gathered(levels[-1], f"node div {FANOUT}", "node") if levels else gathered(records, f"offset div {RANGE_BYTES}", "offset")
        rows.write.parquet(f"{folder}/{len(levels)}")
        levels.append(spark.read.parquet(f"{folder}/{len(levels)}"))
        top = levels[-1].agg(F.max("node")).first()[0] or 0
    return levels


def audit_replicas(records: DataFrame, replica: DataFrame) -> DataFrame:
    """The records in which two replicas differ: ``file, offset, uri, status``;
    status is changed, missing (from the replica) or added.

    Both sides are tables of record hashes and should be stored ones, as they
    are read more than once.  Equal replicas, or empty ones, give no rows.
    """
    ours, theirs = merkle_levels(records), merkle_levels(replica)
    height = max(len(ours), len(theirs))
    suspects = None
    for level in range(height - 1, -1, -1):
        # the lower tree has no such level: its root is followed all the same
        if level >= min(len(ours), len(theirs)):
            continue
        a, b = ours[level], theirs[level]
        if suspects is not None:
            above = suspects.select("file", F.col("node").alias("parent"))
            a, b = (x.withColumn("parent", F.expr(f"node div {FANOUT}")).join(above, ["file", "parent"], "left_semi") for x in (a, b))
        suspects = reliable_checkpoint(
            a.select("file", "node", F.col("sha256").alias("a")).join(b.select("file", "node", F.col("sha256").alias("b")), ["file", "node"], "full")
            .filter(~F.col("a").eqNullSafe(F.col("b"))).select("file", "node")
        )
    node = F.expr(f"offset div {RANGE_BYTES}")
    left, right = (x.withColumn("node", node).join(suspects, ["file", "node"], "left_semi") for x in (records, replica))
    a = left.select("file", "offset", F.col("uri").alias("uri_a"), F.col("sha256").alias("a"))
    b = right.select("file", "offset", F.col("uri").alias("uri_b"), F.col("sha256").alias("b"))
    status = F.when(F.col("b").isNull(), "missing").when(F.col("a").isNull(), "added").otherwise("changed")
    return (
        a.join(b, ["file", "offset"], "full").filter(~F.col("a").eqNullSafe(F.col("b")))
        .select("file", "offset", F.coalesce("uri_a", "uri_b").alias("uri"), status.alias("status"))
    )
