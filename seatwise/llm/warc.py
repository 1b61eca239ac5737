"""WARC archives of pages: writing with revisits, and a reader that salvages.

Records are written by Spark's text writer, whose line separator is the blank
lines that end a record, so archives can lie wherever Spark can write.  The
reader checks each record's version line, length, end and digest.  Where a
check fails it searches on for the next gzip member or version line and logs
the bytes between as a gap.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.llm.work_tables import marked, stored
from seatwise.session import ship_package

END = b"\r\n\r\n"
VERSION = re.compile(rb"WARC/1\.[01]\r\n")
MEMBER = b"\x1f\x8b\x08"
#: Payloads below this many bytes are always written in full.
LEAST_REVISIT = 100
#: A reading task holds one archive file, so larger pages share a file with fewer
#: others: (bytes of a page up to which, pages in a file at most).
FILE_PAGES = ((1 << 16, 2000), (1 << 20, 120), (1 << 24, 8), (1 << 31, 1))
RECORD = ("file string, at long, record_id string, type string, url string, refers_to string, "
          "payload_bytes long, payload_digest string, payload binary, gap_bytes long, problem string")


def write_pages(pages: DataFrame, path: str) -> None:
    """Write a record for each page (page_id, url, html) into archives below ``path``.

    Of pages with equal html of at least 100 bytes the one with the smallest
    page_id becomes a response, the others revisit it.  Null html is empty, a
    null url is left out."""
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")) \
        .withColumns({"digest": F.sha2("html", 256), "size": F.octet_length("html")})
    first = stored(rows.where(F.col("size") >= LEAST_REVISIT).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
                   .where("n > 1").select("digest", "first"), "repeated-pages")
    # Pages whose digest surely does not repeat are written where they are read.
    split = marked(rows, first, "digest", "_maybe")
    repeated = split.where("_maybe").join(first, "digest", "left").select(*rows.columns, "first")
    rows = split.where("not _maybe").select(*rows.columns, F.lit(None).cast(first.schema["first"].dataType).alias("first")).union(repeated)
    revisit = F.coalesce(F.col("first") != F.col("page_id"), F.lit(False))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size"), F.lit("\r\n\r\n"))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("html")))
    url = F.regexp_replace("url", r"[\x00-\x20\x7f]", "%20")
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"),
        F.coalesce(F.concat(F.lit("\r\nWARC-Target-URI: "), url), F.lit("")),
        F.lit("\r\nWARC-Payload-Digest: sha256:"), F.col("digest"),
        F.when(revisit, F.concat(F.lit("\r\nWARC-Refers-To: <urn:page:"), F.col("first"), F.lit(
            ">\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http;msgtype=response\r\nContent-Length: "), F.octet_length(block), F.lit("\r\n\r\n"))
    least = [0] + [most for most, _ in FILE_PAGES[:-1]]
    kind = F.size(F.filter(F.array(*map(F.lit, least)), lambda x: x <= F.octet_length(F.coalesce("html", F.lit("")))))
    for k in sorted(r[0] for r in pages.select(kind).distinct().collect()) or [1]:
        most = least[k] if k < len(least) else 1 << 31
        part = rows.where((F.col("size") >= least[k - 1]) & (F.col("size") < most))
        part.select(F.concat(head, block)).write.option("lineSep", END.decode()).option("maxRecordsPerFile", FILE_PAGES[k - 1][1]) \
            .text(f"{path}/size-{k}")


def _headers(data: bytes) -> dict[str, str]:
    lines = (line.partition(b":") for line in data.split(b"\r\n"))
    return {k.strip().lower().decode("latin-1"): v.strip().decode("utf-8", "replace") for k, _, v in lines}


def _record(data: bytes, at: int) -> tuple[dict | None, int | str]:
    """The record that begins at ``at`` and the place after it, or none and what is wrong."""
    if not VERSION.match(data, at):
        return None, "no version line"
    body = data.find(END, at) + len(END)
    if body < len(END):
        return None, "headers without end"
    head = _headers(data[at:body - len(END)])
    size = head.get("content-length", "")
    if not size.isdigit():
        return None, "no content length"
    stop = body + int(size)
    if data[stop:stop + len(END)] != END:
        return None, "length does not lead to the record's end"
    block = data[body:stop]
    http, payload, known = {}, block, len(block)
    if "application/http" in head.get("content-type", ""):
        top, _, payload = block.partition(END)
        http = _headers(top)
        known = int(http["content-length"]) if http.get("content-length", "").isdigit() else len(payload)
    digest = head.get("warc-payload-digest", "").removeprefix("sha256:")
    if head.get("warc-type") != "revisit":
        actual = hashlib.sha256(payload).hexdigest()
        if head.get("warc-payload-digest", "").startswith("sha256:") and actual != digest:
            return None, "payload does not match its digest"
        digest, known = actual, len(payload)
    return {"record_id": head.get("warc-record-id"), "type": head.get("warc-type"), "url": head.get("warc-target-uri"),
            "refers_to": head.get("warc-refers-to"), "payload_bytes": known, "payload_digest": digest, "payload": payload}, stop + len(END)


def _plain(data: bytes, base: int = 0, fixed: bool = False) -> Iterator[dict]:
    """Records and gaps of uncompressed bytes; offsets count from ``base``, or stay there if ``fixed``."""
    at = 0
    while at < len(data):
        record, after = _record(data, at)
        place = base if fixed else base + at
        if record is not None:
            yield record | {"at": place}
        else:
            found = VERSION.search(data, at + 1)
            problem, after = after, found.start() if found else len(data)
            yield {"at": place, "gap_bytes": after - at, "problem": problem}
        at = after


def _member(data: bytes, at: int) -> tuple[bytes, int, str | None]:
    """All that the gzip member at ``at`` yields, the place after it, and what is wrong with it."""
    unzip, out, step = zlib.decompressobj(31), [], 1 << 16
    while at < len(data):
        before = unzip.copy() if step > 1 else None
        chunk = data[at:at + step]
        try:
            out.append(unzip.decompress(chunk))
        except zlib.error as error:
            if before is None:
                return b"".join(out), at, f"gzip: {error}"
            unzip, step = before, 1  # up to the very byte that is wrong
            continue
        at += len(chunk)
        if unzip.eof:
            return b"".join(out), at - len(unzip.unused_data), None
    return b"".join(out), at, "gzip: cut off"


def salvage(data: bytes) -> Iterator[dict]:
    """Every record of an archive that can be recovered, and every gap.

    Takes plain archives, archives of gzip members, and mixtures that damage
    has left.  In a member, offsets are those of the member."""
    at = 0
    while at < len(data):
        if data.startswith(MEMBER, at):
            plain, stop, problem = _member(data, at)
            found = _plain(plain, at, fixed=True)
            if problem is None:
                yield from found
                at = stop
                continue
            # The gap below stands for all that the member did not yield.
            yield from (record for record in found if "gap_bytes" not in record)
        elif VERSION.match(data, at):
            stop = at
            while (record := _record(data, stop))[0] is not None:
                yield record[0] | {"at": stop}
                stop = record[1]
            if stop > at:
                at = stop
                continue
            problem = record[1]
        else:
            problem = "neither member nor version line"
        found, member = VERSION.search(data, at + 1), data.find(MEMBER, at + 1)
        after = min(found.start() if found else len(data), member if member >= 0 else len(data))
        yield {"at": at, "gap_bytes": after - at, "problem": problem}
        at = after


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records and gaps of all archives below ``path``.

    A gap has ``gap_bytes`` and ``problem`` and nothing else but its place.  Of
    a revisit, ``payload_bytes`` and ``payload_digest`` are those of the full payload."""
    ship_package(spark)
    fields = [part.split()[0] for part in RECORD.split(", ")]
    types = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    schema = pa.schema([(part.split()[0], types[part.split()[1]]) for part in RECORD.split(", ")])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(*batch.columns):
                rows, held = [], 0
                for record in salvage(content.as_py()):
                    rows.append({f: record.get(f) for f in fields} | {"file": file.as_py()})
                    held += len(record.get("payload", b""))
                    if held > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select("path", "content").mapInArrow(read, RECORD)
