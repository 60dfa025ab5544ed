"""Web pages as WARC archives: writing them with repeated payloads stored once, and reading them back.

A payload may hold bytes that look like the start of a record. Reading therefore
lists every such place with the offset where its record would end, and keeps only
those reachable from the start of the file over the chain of ends.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAGIC = b"WARC/1.0\r\n"
LEAST_SHARED = 100
RECORDS_PER_FILE = 20_000


def write(pages: DataFrame, path: str, least_shared: int = LEAST_SHARED, records_per_file: int = RECORDS_PER_FILE) -> None:
    """Write one record per page to a new folder of archives, each file compressed as a whole.

    Reads ``page_id``, ``url`` and ``html`` (null: an empty payload). Of pages with equal
    payloads of at least ``least_shared`` bytes, the one with the smallest id holds the
    payload and the others refer to it. A page without an id keeps its own payload. An archive file holds at most ``records_per_file``.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7F]+", "%20").alias("url"),
                        html.alias("html"), F.sha2(html.cast("binary"), 256).alias("digest"), F.octet_length(html).cast("long").alias("size"))
    holders = (rows.filter(F.col("size") >= least_shared).groupBy("digest")
               .agg(F.min("page_id").alias("holder"), F.count("*").alias("n")).filter("n > 1").drop("n"))
    revisit = F.col("holder") < F.col("page_id")
    head = [F.lit("WARC/1.0\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
            F.lit("\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
            F.lit(">\r\nWARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
            F.lit("\r\nWARC-Target-URI: "), F.col("url"), F.lit("\r\nWARC-Payload-Digest: sha256:"), F.col("digest"),
            F.when(revisit, F.concat(F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
                                           "\r\nWARC-Refers-To: <urn:page:"), F.col("holder").cast("string"), F.lit(">"))).otherwise(""),
            F.lit("\r\nX-Payload-Length: "), F.col("size").cast("string"), F.lit("\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
            F.when(revisit, "0").otherwise(F.col("size").cast("string")), F.lit("\r\n\r\n"), F.when(revisit, "").otherwise(F.col("html"))]
    (rows.join(holders, "digest", "left").select(F.concat(*head).alias("value"))
     .write.option("compression", "gzip").option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", records_per_file).text(path))


def _header(data: bytes, at: int) -> tuple[dict[str, str], int]:
    """The fields of the record that seems to start at ``at``, and where its block starts; -1 if it has no length."""
    end = data.find(b"\r\n\r\n", at)
    if end < 0:
        return {}, -1
    lines = (line.partition(b":") for line in data[at + len(MAGIC):end].split(b"\r\n"))
    fields = {name.decode("utf-8", "replace").lower(): value.strip().decode("utf-8", "replace") for name, _, value in lines}
    return fields, end + 4 if fields.get("content-length", "").isascii() and fields.get("content-length", "").isdigit() else -1


def reachable(successors: np.ndarray) -> np.ndarray:
    """Which candidates the chain from the first one passes; a successor of -1 ends it.

    Pointer jumping: each round doubles the length of every jump, and what has been
    reached so far reaches as much again.
    """
    last = len(successors)
    jumps = np.append(np.where(successors < 0, last, successors), last)
    reached = np.zeros(last + 1, bool)
    reached[:1] = True
    while True:
        following = reached.copy()
        following[jumps[reached]] = True
        if (following == reached).all() and (jumps[reached] == last).all():
            return reached[:last]
        reached, jumps = following, jumps[jumps]


def records(data: bytes) -> list[tuple[int, dict[str, str], bytes]]:
    """Offset, header fields and block of each true record of an archive; bytes after a broken record are left out."""
    starts, at = [], data.find(MAGIC)
    while at >= 0:
        starts.append(at)
        at = data.find(MAGIC, at + 1)
    if not starts or starts[0]:
        return []
    headers = [_header(data, s) for s in starts]
    ends = np.array([b + int(h["content-length"][:18]) if b >= 0 else -1 for h, b in headers])
    following = np.searchsorted(starts, ends + 4)
    linked = (ends >= 0) & (following < len(starts))
    linked[linked] = np.array(starts)[following[linked]] == ends[linked] + 4
    kept = np.flatnonzero(reachable(np.where(linked, following, -1)))
    return [(starts[i], headers[i][0], data[headers[i][1]:ends[i]]) for i in kept.tolist() if 0 <= ends[i] <= len(data)]


def unpacked(data: bytes) -> bytes:
    """An archive's records, whether it is compressed (whole or record by record) or not."""
    return gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data


def read(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives in a folder: archive, offset, fields (names in lower case) and payload.

    Files may have any name that doesn't start with a dot or an underscore. A task holds
    one archive file at a time, unpacked; a file over 2 GB makes the read fail.
    """
    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, content in zip(batch["path"], batch["content"]):
                found = records(unpacked(content.as_py()))
                for row in range(0, len(found), 1000):
                    part = found[row:row + 1000]
                    yield pa.record_batch([pa.array([archive.as_py()] * len(part)), pa.array([r[0] for r in part], pa.int64()),
                                           pa.array([list(r[1].items()) for r in part], pa.map_(pa.string(), pa.string())),
                                           pa.array([r[2] for r in part], pa.binary())], ["archive", "offset", "fields", "payload"])

    return (spark.read.format("binaryFile").load(path).select("path", "content")
            .mapInArrow(parsed, "archive string, offset long, fields map<string,string>, payload binary"))
