"""Web archives (WARC 1.1) and the audit of their replicas.

The audit hashes every record, hashes the records that begin in one range of
offsets to a leaf, and hashes leaves to archives and archives to a tree with
one root. Two replicas with the same root are the same. Otherwise only the
branches that differ are followed down, and records are compared only in
ranges that differ, so what is looked at grows with the damage. There they are
matched by id and content, then by id, then by offset, as a lost or longer
record moves all that follow it in its archive.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import zlib
from collections import defaultdict, deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from wardflow.operators.numbering import dense_index
from wardflow.operators.staging import Stager

ARCHIVE_RECORDS = 1000
RANGE_BYTES, FAN_OUT = 65_536, 16
PIECE_BYTES = 16_384
END = "\r\n\r\n"
MEMBER = re.compile(rb"\x1f\x8b\x08[\x00-\x1f]")
START = re.compile(rb"WARC/\d\.\d\r\n[A-Za-z-]+:")
LENGTH_LINE = re.compile(rb"(?i)\r\ncontent-length:[ \t]*(\d+)")
ID_LINE = re.compile(rb"(?i)\r\nwarc-record-id:[ \t]*<?([^>\r\n]*)>?")


def _compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            members = []
            for record in batch.column(0)[at:at + 500].to_pylist():
                member = gzip.compress(record.encode(), 6, mtime=0)
                # A member ends with its length; only from 16 MB on is the last byte not 0, and an empty member mends that.
                members.append(member if member[-1] == 0 else member + gzip.compress(b"", mtime=0))
            yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], ["member"])


def pack_records(pages: DataFrame, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """``member``: each row of ``pages`` (page_id, url, html) as a record in a gzip member of its own.

    Null pages are empty, null addresses are left out.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    head = F.concat_ws("\r\n", F.lit("WARC/1.1"), F.lit("WARC-Type: resource"), F.lit(f"WARC-Date: {date}"),
                       F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")),
                       F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]", "")), F.lit("Content-Type: text/html"),
                       F.concat(F.lit("Content-Length: "), F.octet_length(html)))
    return pages.select(F.concat(head, F.lit(END), html, F.lit(END)).alias("record")).mapInArrow(_compress, "member binary")


def write_members(members: DataFrame, path: str) -> None:
    """Write the members of :func:`pack_records` as archives of up to ARCHIVE_RECORDS records.

    Each task writes its rows in their order, so nothing is shuffled. The
    text writer needs a separator: it is the 0 that every member ends with.
    """
    body = F.expr("substring(member, 1, octet_length(member) - 1)").cast("string")
    members.select(body.alias("value")).write.option("lineSep", "\0").option("maxRecordsPerFile", ARCHIVE_RECORDS).text(path)


def write_warc(pages: DataFrame, path: str, date: str = "2024-01-01T00:00:00Z") -> None:
    """Write ``pages`` (page_id, url, html) as archives with a gzip member for each record."""
    write_members(pack_records(pages, date), path)


def members(data: bytes) -> Iterator[tuple[int, int, bytes | None]]:
    """Offset, length and content of each gzip member; None for what can't be unpacked, up to the next member's start."""
    at, view = 0, memoryview(data)
    while at < len(data):
        unzip, parts, end = zlib.decompressobj(31), [], at
        try:
            while not unzip.eof and end < len(data):
                parts.append(unzip.decompress(view[end:end + PIECE_BYTES]))
                end = min(len(data), end + PIECE_BYTES)
        except zlib.error:
            pass
        if unzip.eof:
            end -= len(unzip.unused_data)
            yield at, end - at, b"".join(parts)
        else:
            found = MEMBER.search(data, at + 1)
            end = found.start() if found else len(data)
            yield at, end - at, None
        at = end


def records(data: bytes) -> Iterator[tuple[int, int, str]]:
    """Offset, length and id of each record.

    One whose header can't be read, or whose length doesn't lead to its end,
    reaches to the next record's start; its id is empty if that is lost too.
    """
    at, mark = 0, END.encode()
    while at < len(data):
        head = data.find(mark, at)
        size = LENGTH_LINE.search(data, at, head) if head >= 0 and START.match(data, at) else None
        end = head + 4 + int(size[1]) if size else -1
        following = end + 4
        if size is None or data[end:following] != mark:
            found = START.search(data, at + 1)
            following = found.start() if found else len(data)
            end = following - 4 if data.endswith(mark, at, following) else following
        name = ID_LINE.search(data, at, min(head, end) if head >= 0 else end)
        yield at, end - at, name[1].decode("utf-8", "replace") if name else ""
        at = following


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for archive, content in zip(batch.column(0).to_pylist(), batch.column(1)):
            data, rows = content.as_py(), []
            # The start may be damaged: only plain archives show a record's id.
            packed = data[:2] == b"\x1f\x8b" or not START.match(data) and MEMBER.search(data) and not ID_LINE.search(data)
            for start, length, part in members(data) if packed else [(0, len(data), data)]:
                if part is None:
                    rows.append((archive, start, length, "", hashlib.sha256(data[start:start + length]).digest()))
                else:
                    rows += [(archive, start + at, size, name, hashlib.sha256(part[at:at + size]).digest()) for at, size, name in records(part)]
            if rows:
                types = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["archive", "offset", "length", "record_id", "digest"])


def read_digests(spark: SparkSession, path: str) -> DataFrame:
    """archive, offset, length, record_id and SHA-256 of each record below ``path``.

    An archive's name is its file's, without the unique part that Spark puts
    into it. Offsets are those of a record's gzip member in the file, plus its
    place in the member. A member that can't be unpacked is a record without
    id. A task holds one archive at a time.
    """
    name = F.regexp_replace(F.element_at(F.split("path", "/"), -1), r"-[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", "")
    files = spark.read.format("binaryFile").load(path)
    return files.select(name.alias("archive"), "content").mapInArrow(_digests, "archive string, offset long, length long, record_id string, digest binary")


def _hash(order: str, *parts: Column) -> Column:
    """SHA-256 over the children in their order; a node has few."""
    children = F.sort_array(F.collect_list(F.struct(order, F.concat(*parts).alias("part"))))
    return F.unhex(F.sha2(F.aggregate(children["part"], F.lit(b""), lambda a, b: F.concat(a, b)), 256))


def build_tree(digests: DataFrame, stage: Stager, name: str, numbers: DataFrame, levels: int) -> list[DataFrame]:
    """Levels of the tree from the ranges of offsets up to the root; each has node, parent and hash."""
    text = lambda c: F.col(c).cast("string").cast("binary")
    bar = F.lit(b"|")
    at = F.floor(F.col("offset") / RANGE_BYTES)
    ranges = digests.join(numbers, "archive").groupBy("number", at.alias("range")).agg(
        _hash("offset", text("offset"), bar, text("length"), bar, F.col("digest")).alias("hash"))
    ranges = stage(ranges.select(F.struct("number", "range").alias("node"), F.col("number").alias("parent"), "hash"), f"{name}-ranges")
    tree = [ranges]
    for _ in range(levels):
        up = tree[-1].groupBy(F.col("parent").alias("node")).agg(_hash("node", F.col("hash")).alias("hash"))
        tree.append(stage(up.select("node", F.floor(F.col("node") / FAN_OUT).alias("parent"), "hash"), f"{name}-nodes"))
    return tree


def _match(table: pa.Table) -> pa.Table:
    """Differences of one archive, from its records in the ranges that differ."""
    archive, sides = table.column("archive")[0].as_py(), ([], [])
    for row in zip(*(table.column(c).to_pylist() for c in ("second", "offset", "record_id", "digest"))):
        sides[row[0]].append(row[1:])
    mine, theirs = map(sorted, sides)
    out = []
    for key in (lambda r: r[1:], lambda r: r[1] or None, lambda r: r[0]):
        waiting, left = defaultdict(deque), []
        for row in theirs:
            waiting[key(row)].append(row)
        unnamed = waiting.pop(None, [])
        for row in mine:
            if not waiting.get(key(row)):
                left.append(row)
                continue
            other = waiting[key(row)].popleft()
            if row[2] != other[2]:
                out.append((archive, row[0], row[1] or other[1], "changed"))
        mine, theirs = left, sorted([*unnamed, *(r for rows in waiting.values() for r in rows)])
    out += [(archive, *r[:2], status) for rows, status in ((mine, "missing"), (theirs, "extra")) for r in rows]
    types = [pa.string(), pa.int64(), pa.string(), pa.string()]
    return pa.table([pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 4, types)], ["archive", "offset", "record_id", "status"])


def audit_replicas(spark: SparkSession, first: str, second: str) -> DataFrame:
    """Records in which the archives below two paths differ.

    Returns archive, offset, record_id and status: ``changed``, ``missing``
    (from the second replica's archive) or ``extra`` (only there). The offset
    is that in the first replica, of extra records that in the second. A
    record that only moved within its archive is no difference. Equal
    replicas, also two empty ones, give no rows.
    """
    stage = Stager(spark)
    mine, theirs = (stage(read_digests(spark, path), name) for path, name in ((first, "first"), (second, "second")))
    # Both trees number the archives alike. An archive of a thousand records is one row.
    names = mine.select("archive").union(theirs.select("archive")).distinct()
    numbers = stage(dense_index(names, ["archive"], "number").select("archive", "number"), "archives")
    levels, top = 1, numbers.count()
    while top > 1:
        levels, top = levels + 1, -(-top // FAN_OUT)
    trees = [build_tree(d, stage, n, numbers, levels) for d, n in ((mine, "first"), (theirs, "second"))]
    differing = None
    for a, b in zip(*(reversed(t) for t in trees)):  # from the root down
        if differing is not None:
            a, b = (x.join(differing, "parent", "left_semi") for x in (a, b))
        b = b.select(F.col("node").alias("_node"), F.col("hash").alias("_hash"))
        differing = stage(a.join(b, F.col("node") == F.col("_node"), "full").where(~F.col("hash").eqNullSafe(F.col("_hash")))
                          .select(F.coalesce("node", "_node").alias("parent")), "differing")
    ranges = differing.select("parent.number", "parent.range").join(numbers, "number").select("archive", "range")
    at = F.floor(F.col("offset") / RANGE_BYTES)
    mine, theirs = (d.withColumn("range", at).join(ranges, ["archive", "range"], "left_semi") for d in (mine, theirs))
    both = mine.withColumn("second", F.lit(False)).unionByName(theirs.withColumn("second", F.lit(True)))
    return both.groupBy("archive").applyInArrow(_match, "archive string, offset long, record_id string, status string")
