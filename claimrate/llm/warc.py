"""Web archives (WARC 1.1): written with Spark's text writer, read back by verified record boundaries.

A payload may itself hold text that looks like the start of a record. Tasks
therefore only propose records: wherever the version line occurs, they note the
offset and, from the declared length, the offset of the record that must follow.
Offsets that can be reached from the start of a file are records; the others lie
inside a payload.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimrate.llm.shared import spread_join
from claimrate.sources.storage import cut_lineage, stored
from claimrate.workers import ship_package_code

VERSION = "WARC/1.1\r\n"
BREAK = "\r\n\r\n"
# the digits of radix 32, and those of base-32 text, in order
RADIX_32, BASE_32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
FIELD = re.compile(rb"^([A-Za-z-]+): (.*?)\r?$", re.M)


def base32_sha1(payload: F.Column) -> F.Column:
    """Upper-case base-32 SHA-1, the way archives write payload digests."""
    digest = F.sha1(payload.cast("binary"))
    parts = [F.lpad(F.conv(F.substring(digest, 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*parts), RADIX_32, BASE_32)


def _urn(page: F.Column) -> F.Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))


def write_archives(
    pages: DataFrame, path: str, date: str = "2026-01-01T00:00:00Z", records_per_file: int = 50_000,
    page_id: str = "page_id", url: str = "url", html: str = "html",
) -> None:
    """Write one record per page into WARC files under ``path``, a new folder.

    Of pages with equal payloads, the one with the smallest page_id is a
    response; the others are revisits that refer to it and carry no payload. A
    null html is an empty payload. Pages that repeat both page_id and payload
    are written as often as they occur. Pages without a page_id are responses
    unless a page with one has their payload. An empty table gives an empty
    folder. Other columns are ignored.
    """
    payload = F.coalesce(F.col(html).cast("string"), F.lit(""))
    rows = pages.select(F.col(page_id).cast("long").alias("id"), F.col(url).cast("string").alias("url"), payload.alias("payload"))
    marked = rows.select("id", base32_sha1(F.col("payload")).alias("digest"))
    first = marked.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    later = spread_join(marked, first, "digest", "id").where("first is not null and not (id <=> first)")
    later = stored(later.select(F.coalesce("id", F.lit(-1)).alias("key"), "digest", "first").distinct())

    records = rows.withColumn("digest", base32_sha1(F.col("payload"))).withColumn("key", F.coalesce("id", F.lit(-1)))
    records = records.join(later, ["key", "digest"], "left")
    again = F.col("first").isNotNull()
    size = F.octet_length("payload").cast("string")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), size, F.lit(BREAK))
    block = F.when(again, http).otherwise(F.concat(http, F.col("payload")))
    head = [
        F.concat(F.lit("WARC-Type: "), F.when(again, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), _urn(F.col("id"))),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20]", "%20")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(again, F.concat(F.lit("WARC-Refers-To: "), _urn(F.col("first")))),
        F.when(again, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length("block").cast("string")),
    ]
    text = F.concat(F.lit(VERSION), F.concat_ws("\r\n", *head), F.lit(BREAK), F.col("block"))
    lines = records.withColumn("block", block).select(text.alias("value"))
    lines.write.option("lineSep", BREAK).option("maxRecordsPerFile", records_per_file).text(path)


def read_record(piece: bytes) -> dict | None:
    """Fields of the record that starts with this piece (its version line cut off); None if it is none.

    ``size`` counts from the version line to the start of the next record.
    """
    head, gap, block = piece.partition(b"\r\n\r\n")
    fields = {k.lower(): v for k, v in FIELD.findall(head)}
    length = fields.get(b"content-length", b"")
    if not gap or not length.isdigit():
        return None
    http, _, payload = block[: int(length)].partition(b"\r\n\r\n")
    told = {k.lower(): v for k, v in FIELD.findall(http)}
    kind = fields.get(b"warc-type", b"").decode("utf-8", "replace")
    ids = [re.fullmatch(rb"<urn:page:(-?\d+)>", fields.get(k, b"")) for k in (b"warc-record-id", b"warc-refers-to")]
    revisit = kind == "revisit"
    digest = fields.get(b"warc-payload-digest", b"").decode().removeprefix("sha1:")
    return {
        "size": len(VERSION) + len(head) + 4 + int(length) + 4,
        "whole": len(block) >= int(length),
        "page_id": int(ids[0][1]) if ids[0] else None,
        "refers_to": int(ids[1][1]) if ids[1] else None,
        "record_type": kind,
        "payload_bytes": int(told.get(b"content-length", 0)) if revisit else len(payload),
        "payload_digest": digest if revisit else base64.b32encode(hashlib.sha1(payload).digest()).decode(),
    }


RECORD = "page_id long, refers_to long, record_type string, payload_bytes long, payload_digest string"
PIECE = f"file string, block long, at long, length long, size long, whole boolean, {RECORD}"


def _pieces(spark: SparkSession, path: str, keep_text: bool = False) -> DataFrame:
    """What lies between version lines: its offset within its file block, its length and the record it would start."""
    ship_package_code()

    def propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, at = None, 0
        for batch in batches:
            rows = []
            for value, file, block in zip(batch.column(0), batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                if (file, block) != here:
                    here, at = (file, block), 0
                piece = value.as_buffer().to_pybytes()
                row = {"file": file, "block": block, "at": at, "length": len(piece) + len(VERSION)}
                rows.append(row | ({"text": piece} if keep_text else read_record(piece) or {}))
                at += row["length"]
            yield pa.RecordBatch.from_pylist(rows, schema)

    kinds = {"string": pa.string(), "long": pa.int64(), "boolean": pa.bool_(), "binary": pa.binary()}
    layout = "file string, block long, at long, length long, text binary" if keep_text else PIECE
    schema = pa.schema([(c.split()[0], kinds[c.split()[1]]) for c in layout.split(", ")])
    lines = spark.read.option("lineSep", VERSION).text(path)
    return lines.select("value", "_metadata.file_path", "_metadata.file_block_start").mapInArrow(propose, layout)


def reachable(at: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Which offsets a chain from the first one (0) visits; each round doubles the length of every jump."""
    n = len(at)
    to = np.searchsorted(at, following)
    to = np.where((to < n) & (at[np.minimum(to, n - 1)] == following), to, n)
    to = np.append(to, n)
    seen = np.zeros(n + 1, bool)
    seen[0] = n > 0 and at[0] == 0
    while True:
        more = seen.copy()
        more[to[seen]] = True
        if (more == seen).all() and (to == to[to]).all():
            return more[:n]
        seen, to = more, to[to]


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all WARC files under ``path``: page_id, payload_bytes, payload_digest, record_type, refers_to.

    Digests of responses are computed from the payloads read. Only offsets are
    gathered by file, a few bytes for each record. Payloads that hold a version
    line arrive in several pieces and are put together before they are judged.
    """
    proposed = cut_lineage(_pieces(spark, path))
    blocks = proposed.groupBy("file", "block").agg(F.sum("length").alias("_length"))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("file", "block", F.coalesce(F.sum("_length").over(before), F.lit(0)).alias("_base"))
    placed = proposed.join(blocks, ["file", "block"]).withColumn("start", F.col("_base") + F.col("at") - len(VERSION))

    def verify(part: pd.DataFrame) -> pd.DataFrame:
        part = part[part["start"] >= 0].sort_values("start")
        start = part["start"].to_numpy(np.int64)
        real = reachable(start, start + part["size"].fillna(0).to_numpy(np.int64))
        owner = start[np.maximum.accumulate(np.where(real, np.arange(len(start)), 0))] if len(start) else start
        return part.assign(record=owner)[["file", "block", "at", "start", "record"]]

    key = ["file", "block", "at"]
    offsets = placed.select(*key, "start", "size")
    chain = stored(offsets.groupBy("file").applyInPandas(verify, "file string, block long, at long, start long, record long"))
    columns = [c.split()[0] for c in RECORD.split(", ")]
    records = proposed.join(chain.where("start = record"), key)
    whole = records.where("whole").select(*columns)
    broken = stored(records.where("not whole").select("file", "record"))
    if not broken.isEmpty():
        parts = chain.join(broken, ["file", "record"], "left_semi")
        texts = _pieces(spark, path, keep_text=True).join(parts, key)
        whole = whole.unionByName(texts.groupBy("file", "record").applyInPandas(_joined, RECORD))
    return whole.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def _joined(parts: pd.DataFrame) -> pd.DataFrame:
    text = VERSION.encode().join(parts.sort_values("start")["text"])
    record = read_record(text)
    return pd.DataFrame([{c.split()[0]: record[c.split()[0]] for c in RECORD.split(", ")}])
