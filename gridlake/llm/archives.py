"""Convert legacy ARC web archives to WARC, and read WARC archives back.

Archives come as ``path, content``, as Spark's ``binaryFile`` source gives
them, plain or gzipped.  An ARC record is a header line, whose fields depend on
the file's version, and as many bytes as its last field declares.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from gridlake.llm.common import stored
from gridlake.session import work_dir

# Fields of a record's header line by archive version.
ARC_FIELDS = {
    1: ("url", "ip", "date", "mime", "length"),
    2: ("url", "ip", "date", "mime", "status", "checksum", "location", "offset", "filename", "length"),
}
ARC_RECORDS = ("archive string, position long, url string, ip string, date string, mime string, record_id string, "
               "type string, http_header binary, payload binary, payload_bytes long, payload_digest string")
WARC_RECORDS = ("archive string, record_id string, type string, url string, date string, refers_to string, "
                "http_header string, payload_bytes long, payload_digest string, payload binary")
REVISIT = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
RECORDS_PER_ARCHIVE = 2000
BREAK = "\r\n"


def digest(payload: bytes) -> str:
    """Base32 SHA-1, the customary payload digest of web archives."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def iso_date(date: str) -> str:
    """An ARC date of up to 14 digits as a WARC date; missing parts are the earliest, an unreadable date is 1970."""
    digits = date if re.fullmatch(r"\d{4,14}", date) else "1970"
    full = (digits + "00000101000000"[len(digits):]) if len(digits) % 2 == 0 else "19700101000000"
    return f"{full[:4]}-{full[4:6]}-{full[6:8]}T{full[8:10]}:{full[10:12]}:{full[12:14]}Z"


def arc_records(content: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Position, header fields and block of each ARC record after the version block.

    A header line that does not fit the version, or a declared length beyond
    the end of the file, raises ValueError: the rest cannot be located.
    """
    data = gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content
    position, version = 0, 0
    while position < len(data):
        if data[position:position + 1] in b"\r\n":
            position += 1
            continue
        line_end = data.find(b"\n", position)
        line = data[position:line_end if line_end >= 0 else len(data)].decode("utf-8", "replace").rstrip("\r")
        fields, start = line.split(" "), line_end + 1
        if line.startswith("filedesc://") and fields[-1].isdigit():
            version = int(data[start:start + 1].decode())
            position = start + int(fields[-1])
            continue
        names = ARC_FIELDS.get(version, ())
        spare = len(fields) - len(names)  # a url may hold spaces
        if not names or spare < 0 or not fields[-1].isdigit() or start + int(fields[-1]) > len(data) or line_end < 0:
            raise ValueError(f"no ARC record of version {version} at byte {position}: {line[:200]!r}")
        header = dict(zip(names, [" ".join(fields[:spare + 1]), *fields[spare + 1:]]))
        yield position, header, data[start:start + int(header["length"])]
        position = start + int(header["length"])


def read_arc(archives: DataFrame) -> DataFrame:
    """One row per ARC record with the identifiers, types and digests its WARC twin gets.

    The record id is a UUID of the archive, position and url, so converting
    again gives the same ids.  A block that starts with an HTTP status line is a
    ``response`` whose payload follows the HTTP header; any other is a ``resource``.
    """
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [f.split()[0] for f in ARC_RECORDS.split(", ")]
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows = []
                for position, header, block in arc_records(bytes(content)):
                    http = block.startswith(b"HTTP/")
                    head, gap, payload = block.partition(b"\r\n\r\n") if http else (b"", b"", block)
                    name = uuid.uuid5(uuid.NAMESPACE_URL, f"{path}#{position} {header['url']}")
                    rows.append((path, position, header["url"], header["ip"], iso_date(header["date"]),
                                 header["mime"], f"<urn:uuid:{name}>", "response" if http else "resource",
                                 head + gap, payload, len(payload), digest(payload)))
                yield pd.DataFrame(rows, columns=names)

    return archives.select("path", "content").mapInPandas(parse, ARC_RECORDS)


def convert_arc(archives: DataFrame, preference: Column, folder: str | None = None) -> str:
    """Write the ARC records as gzipped WARC files and return their folder.

    Of records with equal payloads the one with the largest ``preference`` (a
    column over the fields of ``read_arc``; then the largest record id) keeps its
    type and payload.  The others become ``revisit`` records that refer to it.
    Only payloads that occur more than once are joined to the records.
    """
    records = read_arc(archives).withColumn("_preference", preference)
    keeper = F.max(F.struct("_preference", "record_id")).alias("keeper")
    repeated = stored(records.groupBy("payload_digest").agg(F.count("*").alias("n"), keeper)
                      .where("n > 1").select("payload_digest", F.col("keeper.record_id").alias("kept_id")), "repeated")
    revisit = F.col("kept_id").isNotNull() & (F.col("kept_id") != F.col("record_id"))
    block = F.when(revisit, F.col("http_header")).otherwise(F.concat("http_header", "payload"))
    http = F.length("http_header") > 0
    fields = [
        ("WARC-Type", F.when(revisit, "revisit").otherwise(F.col("type"))), ("WARC-Record-ID", F.col("record_id")),
        ("WARC-Date", F.col("date")), ("WARC-Target-URI", F.col("url")), ("WARC-IP-Address", F.col("ip")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        ("WARC-Payload-Length", F.col("payload_bytes").cast("string")),
        ("WARC-Profile", F.when(revisit, REVISIT)), ("WARC-Refers-To", F.when(revisit, F.col("kept_id"))),
        ("Content-Type", F.when(http, "application/http; msgtype=response").otherwise(F.col("mime"))),
        ("Content-Length", F.length("_block").cast("string")),
    ]
    header = F.concat_ws(BREAK, F.lit("WARC/1.0"), *[F.concat(F.lit(f"{n}: "), v) for n, v in fields], F.lit(BREAK))
    folder = folder or work_dir(archives.sparkSession, "warc")
    (records.join(repeated, "payload_digest", "left").withColumn("_block", block)
     .select(F.concat(header.cast("binary"), "_block").cast("string"))
     .write.mode("append").option("lineSep", BREAK * 2).option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_ARCHIVE).text(folder))
    return folder


def warc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, by lower-case name, and block of each WARC record."""
    data = gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content
    position = 0
    while (start := data.find(b"WARC/", position)) >= 0:
        end = data.index(b"\r\n\r\n", start) + 4
        lines = data[start:end].decode("utf-8", "replace").split(BREAK)[1:]
        header = {k.lower(): v for k, _, v in (line.partition(": ") for line in lines if line)}
        position = end + int(header["content-length"])
        yield header, data[end:position]


def read_warc(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """One row per WARC record; ``payload`` is null for revisits, and for all if ``payloads`` is false."""
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [f.split()[0] for f in WARC_RECORDS.split(", ")]
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows = []
                for header, block in warc_records(bytes(content)):
                    http = "application/http" in header.get("content-type", "")
                    head, _, payload = block.partition(b"\r\n\r\n") if http else (b"", b"", block)
                    whole = header["warc-type"] != "revisit"
                    rows.append((path, header["warc-record-id"], header["warc-type"], header.get("warc-target-uri"),
                                 header.get("warc-date"), header.get("warc-refers-to"), head.decode("utf-8", "replace"),
                                 len(payload) if whole else int(header["warc-payload-length"]),
                                 digest(payload) if whole else header["warc-payload-digest"].removeprefix("sha1:"),
                                 payload if whole and payloads else None))
                yield pd.DataFrame(rows, columns=names)

    return archives.select("path", "content").mapInPandas(parse, WARC_RECORDS)


def page_archive(archives: DataFrame) -> DataFrame:
    """Convert archives of pages to WARC, read them back and return one row per page.

    The pages' ids are in their HTTP header ``X-Page-Id``.  Of equal pages the
    one with the largest id is the response.
    """
    page_id = F.expr(r"try_cast(nullif(regexp_extract(cast(http_header as string), 'X-Page-Id: (-?[0-9]+)', 1), '') as long)")
    folder = convert_arc(archives, page_id)
    files = archives.sparkSession.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder)
    found = stored(read_warc(files, payloads=False).select(
        page_id.alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"),
        "record_id", F.col("refers_to").alias("kept_id")), "records")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type"]
    whole, revisits = found.where("kept_id is null"), found.where("kept_id is not null")
    kept = whole.select(F.col("record_id").alias("kept_id"), F.col("page_id").alias("refers_to"))
    return (whole.select(*columns, F.lit(None).cast("long").alias("refers_to"))
            .union(revisits.join(kept, "kept_id").select(*columns, "refers_to")))
