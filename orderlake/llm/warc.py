"""Web archives: writing WARC files with segmented records, and reading them back.

The writer frames each page as an HTTP response in chunked transfer coding. A page whose
payload was stored under another page becomes a revisit record, and a record above the
segment size continues in further records. The reader groups continuation records by the
record they continue, orders them by segment number, checks the total length and undoes
the chunked framing.

Archives are written with Spark's text writer, whose line separator is the blank line that
ends a WARC record, and read as binary files; both work on any file system Spark knows.

Defined results: a null body counts as empty; a null key makes the page a response that
nothing refers to; repeated rows are archived as records of their own. A record whose
segments are incomplete comes back with a null payload.
"""

from __future__ import annotations

import datetime as dt
import gzip
import io
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

BLANK_LINE = "\r\n\r\n"
CHUNK_SIZE = re.compile(rb"[0-9A-Fa-f]+")
_HEX_DIGITS, _BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
PARSED = ("record_id string, record_type string, page_id long, refers_to long, payload_digest string, "
          "segment int, total_length long, block binary")


def payload_digest(payload: Column) -> Column:
    """Bare upper-case base32 of the SHA-1 of a binary column, as WARC headers state it."""
    digest = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digest, start, 10), 16, 32), 8, "0") for start in (1, 11, 21, 31)]
    return F.translate(F.upper(F.concat(*groups)), _HEX_DIGITS, _BASE32_DIGITS)


def chunked(body: bytes, size: int) -> bytes:
    """HTTP chunked transfer coding of ``body``."""
    parts = []
    for start in range(0, len(body), size):
        piece = body[start:start + size]
        parts += [b"%x\r\n" % len(piece), piece, b"\r\n"]
    return b"".join([*parts, b"0\r\n\r\n"])


def dechunked(body: bytes) -> bytes | None:
    """The payload inside chunked transfer coding; null if the framing is broken."""
    parts, at = [], 0
    while True:
        line_end = body.find(b"\r\n", at)
        if line_end < 0:
            return None
        digits = body[at:line_end].split(b";")[0].strip(b" \t")
        if not CHUNK_SIZE.fullmatch(digits):
            return None
        size = int(digits, 16)
        at = line_end + 2
        if size == 0:
            return b"".join(parts)
        if body[at + size:at + size + 2] != b"\r\n":
            return None
        parts.append(body[at:at + size])
        at += size + 2


def _record(headers: list[tuple[str, object]], block: bytes) -> bytes:
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in headers if value is not None),
             f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode("utf-8") + b"\r\n\r\n" + block


def page_records(identifier: str, page_id: int | None, uri: str | None, payload: bytes, digest: str,
                 refers_to: int | None, segment_bytes: int, chunk_bytes: int, date: str) -> list[bytes]:
    """The WARC records of one page, captured at ``date``: a revisit, a response, or a response and continuations."""
    uri = "".join((uri or "").split()) or None
    common = [("WARC-Record-ID", f"<urn:uuid:{identifier}>"), ("WARC-Date", date), ("WARC-Target-URI", uri), ("WARC-Page-ID", page_id),
              ("WARC-Payload-Digest", f"sha1:{digest}"), ("Content-Type", "application/http; msgtype=response")]
    if refers_to is not None:
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n"
        return [_record([("WARC-Type", "revisit"), *common, ("WARC-Profile", profile),
                         ("WARC-Refers-To-Page-ID", refers_to)], head.encode())]
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nTransfer-Encoding: chunked\r\n\r\n"
    block = head + chunked(payload, chunk_bytes)
    if len(block) <= segment_bytes:
        return [_record([("WARC-Type", "response"), *common], block)]
    records = [_record([("WARC-Type", "response"), *common, ("WARC-Segment-Number", 1)], block[:segment_bytes])]
    for number, start in enumerate(range(segment_bytes, len(block), segment_bytes), 2):
        last = start + segment_bytes >= len(block)
        records.append(_record([
            ("WARC-Type", "continuation"), ("WARC-Record-ID", f"<urn:uuid:{identifier}:{number}>"), ("WARC-Date", date),
            ("WARC-Segment-Origin-ID", f"<urn:uuid:{identifier}>"), ("WARC-Segment-Number", number),
            ("WARC-Segment-Total-Length", len(block) if last else None)], block[start:start + segment_bytes]))
    return records


def write_archives(pages: DataFrame, path: str, key: str = "page_id", uri: str = "url", body: str = "html",
                   segment_bytes: int = 32_768, chunk_bytes: int = 8_192, records_per_file: int = 8_192,
                   captured: dt.datetime | None = None) -> None:
    """Archive every page below ``path``.

    Of pages with equal payloads the one with the largest key is stored and the others
    revisit it. ``records_per_file`` and ``segment_bytes`` together bound an archive's size.
    Records are dated ``captured``, an instant with its time zone; without it, now.
    """
    date = (captured or dt.datetime.now(dt.timezone.utc)).astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col(body).cast("binary"), F.lit(b""))
    stored = pages.select(F.col(key).cast("long").alias("page_id"), F.col(uri).cast("string").alias("uri"),
                          payload.alias("payload"), payload_digest(payload).alias("digest"))
    largest = stored.groupBy("digest").agg(F.max("page_id").alias("holder"))
    refers_to = F.when(F.col("page_id") < F.col("holder"), F.col("holder"))

    @F.pandas_udf("array<binary>")
    def records(identifier: pd.Series, page_id: pd.Series, uri: pd.Series, payload: pd.Series, digest: pd.Series,
                refers_to: pd.Series) -> pd.Series:
        return pd.Series([page_records(i, int(p) if p else None, u, bytes(b), d, int(r) if r else None,
                                       segment_bytes, chunk_bytes, date)
                          for i, p, u, b, d, r in zip(identifier, page_id, uri, payload, digest, refers_to)],
                         dtype=object)

    (stored.join(largest, "digest")
     .select(F.explode(records(F.uuid(), F.col("page_id").cast("string"), "uri", "payload", "digest",
                               refers_to.cast("string"))).alias("record"))
     .select(F.col("record").cast("string").alias("value"))
     .write.option("lineSep", BLANK_LINE).option("compression", "gzip")
     .option("maxRecordsPerFile", records_per_file).text(path))


def parse_archive(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record, by the stated lengths."""
    while True:
        line = stream.readline()
        if not line:
            return
        if not line.startswith(b"WARC/"):
            continue
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        yield headers, stream.read(int(headers.get("content-length", 0)))


def _number(value: str | None) -> int | None:
    return int(value) if value and value.isdigit() else None


def read_records(spark: SparkSession, path: str, segmented: bool) -> DataFrame:
    """Records of the archives below ``path``: those in segments, or those in one piece."""
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                raw = io.BytesIO(content)
                rows, size = [], 0
                for headers, block in parse_archive(gzip.open(raw) if content[:2] == b"\x1f\x8b" else raw):
                    if ("warc-segment-number" in headers) != segmented:
                        continue
                    origin = headers.get("warc-segment-origin-id") or headers.get("warc-record-id")
                    rows.append((origin, headers.get("warc-type"), _number(headers.get("warc-page-id")),
                                 _number(headers.get("warc-refers-to-page-id")),
                                 headers.get("warc-payload-digest", "").removeprefix("sha1:") or None,
                                 _number(headers.get("warc-segment-number")),
                                 _number(headers.get("warc-segment-total-length")), block))
                    size += len(block)
                    if size > 8_000_000:
                        yield _frame(rows)
                        rows, size = [], 0
                yield _frame(rows)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select("content").mapInPandas(parse, PARSED)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    names = [field.split()[0] for field in PARSED.split(", ")]
    frame = pd.DataFrame(rows, columns=names, dtype=object)
    return frame.astype({"page_id": "Int64", "refers_to": "Int64", "segment": "Int32", "total_length": "Int64"})


def reassemble(segments: DataFrame) -> DataFrame:
    """One record per origin: its segments in order, if none is missing and the length fits."""
    pieces = F.array_sort(F.collect_list(F.struct("segment", "block")))
    first = F.col("segment") == 1
    grouped = segments.groupBy("record_id").agg(
        *[F.max(F.when(first, F.col(name))).alias(name)
          for name in ("record_type", "page_id", "refers_to", "payload_digest")],
        pieces.alias("pieces"), F.max("total_length").alias("total_length"))

    @F.pandas_udf("binary")
    def joined(blocks: pd.Series) -> pd.Series:
        return pd.Series([b"".join(parts) for parts in blocks], dtype=object)

    block = joined(F.col("pieces.block"))
    complete = ((F.array_max("pieces.segment") == F.size("pieces"))
                & (F.aggregate("pieces", F.lit(0).cast("long"), lambda n, p: n + F.length(p["block"]))
                   == F.col("total_length")))
    return grouped.select("record_id", "record_type", "page_id", "refers_to", "payload_digest",
                          F.when(complete, block).alias("block"))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every archived page: page_id, record_type, refers_to, stated payload_digest,
    payload_bytes and payload (null for a revisit, whose length its HTTP header states)."""
    whole = read_records(spark, path, segmented=False).drop("segment", "total_length")
    records = whole.unionByName(reassemble(read_records(spark, path, segmented=True)))

    @F.pandas_udf("payload binary, stated_bytes long")
    def http(blocks: pd.Series) -> pd.DataFrame:
        payloads, stated = [], []
        for block in blocks:
            head, _, body = bytes(block or b"").partition(b"\r\n\r\n")
            fields = {name.strip().lower(): value.strip()
                      for name, _, value in (line.partition(b":") for line in head.split(b"\r\n")[1:])}
            stated.append(_number(fields.get(b"content-length", b"").decode()))
            payloads.append(None if block is None else
                            dechunked(body) if fields.get(b"transfer-encoding") == b"chunked" else body)
        return pd.DataFrame({"payload": pd.Series(payloads, dtype=object),
                             "stated_bytes": pd.Series(stated, dtype="Int64")})

    response = F.col("record_type") == "response"
    return records.withColumn("http", http("block")).select(
        "page_id", "record_type", "refers_to", "payload_digest",
        F.when(response, F.length("http.payload")).otherwise(F.col("http.stated_bytes")).cast("long")
        .alias("payload_bytes"),
        F.when(response, F.col("http.payload")).alias("payload"))
