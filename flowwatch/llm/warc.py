"""Web archives in the WARC format: written as text files by Spark, read back in splits.

Pages become HTTP responses in chunked transfer framing. A long response is
cut into segments: a first record and continuation records that name it. The
reader groups the segments by that name, orders them by number, verifies the
total length and decodes the framing. Pages with equal payloads are stored
once; the others are revisit records that refer to it.

Reading splits files at the version line, which begins every record. The
writer never leaves that line whole inside a record: a chunk ends within the
version, and a header value that ends in it has its last character encoded.

A null html is an empty payload. Repeated rows each get a record of their
own; rows that share the largest page id of a payload are all responses. A
null page id is the smallest. Archives without records give no rows.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowwatch.llm.shared import new_folder, read_table

VERSION = "WARC/1.1\r\n"
#: Bytes of a payload in one chunk of the transfer framing.
CHUNK = 8_192
#: Bytes of a record's block; what is longer goes to continuation records.
SEGMENT = 32_768

HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of a payload in upper-case base32: every 5 hexadecimal digits are 4 digits of it."""
    digest = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digest, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def chunked(payload: bytes) -> bytes:
    """A payload in chunked transfer framing, with no version left whole."""
    cuts = {*range(0, len(payload), CHUNK), len(payload)}
    cuts |= {m.start() + 4 for m in re.finditer(re.escape(VERSION.strip().encode()), payload)}
    ends = sorted(cuts)
    parts = [b"%x\r\n%b\r\n" % (end - start, payload[start:end]) for start, end in zip(ends, ends[1:], strict=False)]
    return b"".join([*parts, b"0\r\n\r\n"])


def unchunked(body: bytes) -> bytes:
    """The payload of a body in chunked transfer framing; a truncated body raises ValueError."""
    parts, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if size == 0:
            return b"".join(parts)
        if len(body) < line + 2 + size:
            raise ValueError("the body ends within a chunk")
        parts.append(body[line + 2 : line + 2 + size])
        at = line + 4 + size


def _header_value(value: str) -> str:
    value = re.sub(r"[\r\n]+", " ", value)
    version = VERSION.strip()
    return f"{value[:-1]}%{ord(version[-1]):02X}" if value.endswith(version) else value


def _record(kind: str, headers: dict, block: bytes) -> bytes:
    lines = {"WARC-Type": kind, **{k: v for k, v in headers.items() if v is not None}, "Content-Length": len(block)}
    head = "".join(f"{name}: {_header_value(str(value))}\r\n" for name, value in lines.items())
    return VERSION.encode() + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _whole(value) -> int | None:
    return None if pd.isna(value) else int(value)


def _records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for page in batch.itertuples(index=False):
            name = f"<urn:uuid:{uuid.uuid4()}>"
            headers = {"WARC-Record-ID": name, "WARC-Target-URI": page.url, "WARC-Date": "1970-01-01T00:00:00Z",
                       "WARC-Payload-Digest": f"sha1:{page.digest}", "Page-ID": _whole(page.page_id)}
            if page.revisit:
                headers |= {"WARC-Refers-To-Target-URI": page.first_url, "Refers-To-Page-ID": _whole(page.first_id)}
                out.append(_record("revisit", headers, HTTP + b"Content-Length: %d\r\n\r\n" % page.size))
                continue
            block = HTTP + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(bytes(page.payload or b""))
            parts = [block[at : at + SEGMENT] for at in range(0, len(block), SEGMENT)]
            if len(parts) == 1:
                out.append(_record("response", headers, block))
                continue
            out.append(_record("response", headers | {"WARC-Segment-Number": 1}, parts[0]))
            for number, part in enumerate(parts[1:], 2):
                more = {"WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Segment-Origin-ID": name,
                        "WARC-Segment-Number": number}
                more |= {"WARC-Segment-Total-Length": len(block)} if number == len(parts) else {}
                out.append(_record("continuation", more, part))
        yield pd.DataFrame({"record": out})


def write_archives(pages: DataFrame, folder: str) -> None:
    """Writes a record for every row of ``pages`` (``page_id``, ``url``, ``html``) to archives in ``folder``."""
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        payload.alias("payload"), base32_sha1(payload).alias("digest"))
    first = rows.groupBy(F.col("digest").alias("of")).agg(F.max(F.struct("page_id", "url")).alias("first"))
    revisit = ~F.col("page_id").eqNullSafe(F.col("first.page_id"))
    records = (
        rows.join(first, F.col("digest") == F.col("of"))
        .select("page_id", "url", "digest", revisit.alias("revisit"), F.octet_length("payload").alias("size"),
                F.when(~revisit, F.col("payload")).alias("payload"),
                F.col("first.page_id").alias("first_id"), F.col("first.url").alias("first_url"))
        .mapInPandas(_records, "record binary")
    )
    # The writer ends each row with a newline, the last byte of a record.
    text = F.expr("CAST(substring(record, 1, octet_length(record) - 1) AS STRING)")
    records.select(text.alias("value")).write.option("compression", "gzip").text(folder)


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all archives in ``folder``: named headers and the block.

    ``whole`` tells whether the block has the length that its header states.
    """
    rows = spark.read.option("lineSep", VERSION).text(folder).where("value != ''")
    head = F.substring_index("value", "\r\n\r\n", 1)
    start = F.octet_length(head) + 5

    def header(name: str) -> Column:
        found = F.regexp_extract("head", rf"(?im)^{name}:[ \t]*(.*?)\r?$", 1)
        return F.when(found != "", found)

    return rows.select(head.alias("head"), F.substring(F.col("value").cast("binary"), start, 2**31 - 1).alias("rest")).select(
        header("WARC-Type").alias("type"), header("WARC-Record-ID").alias("record_id"),
        header("WARC-Target-URI").alias("url"), header("WARC-Payload-Digest").alias("digest"),
        header("Page-ID").cast("long").alias("page_id"), header("Refers-To-Page-ID").cast("long").alias("refers_to"),
        header("WARC-Segment-Origin-ID").alias("origin_id"), header("WARC-Segment-Number").cast("int").alias("segment"),
        header("WARC-Segment-Total-Length").cast("long").alias("total_length"),
        header("Content-Length").cast("int").alias("length"), "rest",
    ).selectExpr("* EXCEPT (rest, length)", "substring(rest, 1, length) AS block",
                 "octet_length(rest) >= length AS whole")


def reassembled(records: DataFrame) -> DataFrame:
    """Responses and revisits with their whole blocks; segments are joined in order.

    Only segments move between machines. ``whole`` is false if one is missing
    or the total length isn't the one stated.
    """
    kept = ["type", "page_id", "url", "digest", "refers_to", "block", "whole"]
    single = records.where("segment IS NULL").select(*kept)
    parts = records.where("segment IS NOT NULL").groupBy(F.coalesce("origin_id", "record_id").alias("origin")).agg(
        F.array_sort(F.collect_list(F.struct("segment", "block"))).alias("parts"),
        *(F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c) for c in kept[:5]),
        F.max("total_length").alias("total_length"), F.min("whole").alias("whole"))
    block = F.expr("aggregate(parts, CAST('' AS BINARY), (all, p) -> concat(all, p.block))")
    joined = parts.withColumn("block", block).withColumn(
        "whole", F.coalesce(F.col("whole") & (F.octet_length("block") == F.col("total_length")), F.lit(False)))
    return single.unionByName(joined.select(*kept))


PAYLOADS = "page_id long, url string, type string, refers_to long, digest string, payload binary, size long, whole boolean"


def _payloads(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = []
        for block, kind, whole in zip(batch.block, batch.type, batch.whole, strict=True):
            head, _, body = bytes(block).partition(b"\r\n\r\n")
            stated = re.search(rb"(?im)^content-length:\s*(\d+)", head)
            if kind == "revisit":
                found.append((None, int(stated[1]) if stated else None, whole))
                continue
            try:
                payload = unchunked(body) if re.search(rb"(?im)^transfer-encoding:\s*chunked", head) else body
                found.append((payload, len(payload), whole))
            except ValueError:
                found.append((None, None, False))
        payload, size, whole = zip(*found, strict=True) if found else ((), (), ())
        out = batch.drop(columns="block").assign(payload=payload, size=pd.array(size, "Int64"), whole=whole)
        yield out.astype({"page_id": "Int64", "refers_to": "Int64"})


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every page in the archives: its payload, or for a revisit the page that has it."""
    return reassembled(read_records(spark, folder)).mapInPandas(_payloads, PAYLOADS)


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes ``pages`` to archives in the shared folder and describes what they give back."""
    folder = new_folder(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), folder)
    pages = read_archives(spark, folder)
    revisit = F.col("type") == "revisit"
    digest = F.when(revisit, F.substring_index("digest", ":", -1)).otherwise(base32_sha1(F.col("payload")))
    return pages.select("page_id", F.col("size").alias("payload_bytes"), digest.alias("payload_digest"),
                        F.col("type").alias("record_type"), "refers_to", "whole")
