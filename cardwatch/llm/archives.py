"""Convert legacy ARC web archives to WARC, and read WARC archives.

An ARC file opens with a version block that says which fields a record's header
line has; the line ends with the record's declared length. The converter turns
every record into a WARC response, with an identifier, a timestamp and digests
derived from the ARC record. Of records with equal payloads only the first
capture keeps its payload; the others become revisit records that refer to it.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.tables import stored

#: Fields of a record's header line by ARC version.
ARC_FIELDS = {
    "1": ("url", "ip", "date", "type", "length"),
    "2": ("url", "ip", "date", "type", "status", "checksum", "location", "offset", "file", "length"),
}
RECORD = "id string, url string, ip string, date string, head binary, payload binary, digest string, payload_bytes long"
#: Shorter payloads are always kept: a revisit record would not save space.
LEAST_SHARED_BYTES = 100


def arc_records(name: str, content: bytes) -> Iterator[tuple[dict[str, str], int, bytes]]:
    """Header fields, position and body of the records of one ARC file."""
    line, _, rest = content.partition(b"\n")
    version_line = rest.partition(b"\n")[0]
    version = version_line.split(b" ")[0].decode("ascii", "replace")
    if not line.startswith(b"filedesc://") or version not in ARC_FIELDS:
        raise ValueError(f"{name}: not an ARC file of version 1 or 2")
    at = len(line) + 1 + int(line.rsplit(b" ", 1)[1])
    fields = ARC_FIELDS[version]
    while at < len(content):
        if content[at] in b"\r\n":  # blank line between records
            at += 1
            continue
        end = content.index(b"\n", at)
        # Only the URL may hold spaces, so fields are taken from the right.
        values = content[at:end].decode("utf-8", "replace").rsplit(" ", len(fields) - 1)
        if len(values) != len(fields):
            raise ValueError(f"{name}: header line at byte {at} has {len(values)} fields, not {len(fields)}")
        header = dict(zip(fields, values, strict=True))
        start, length = end + 1, int(header["length"])
        if start + length > len(content):
            raise ValueError(f"{name}: record at byte {at} is cut off")
        yield header, at, content[start : start + length]
        at = start + length


def read_arc(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Records of ARC files (path, content), as the binaryFile source gives
    them. The HTTP head is split from the payload; without ``payloads`` only
    the digests are returned."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1), strict=True):
                rows = []
                name, data = path.as_py(), content.as_py()
                for header, at, body in arc_records(name, data):
                    head, gap, payload = body.partition(b"\r\n\r\n") if body.startswith(b"HTTP/") else (b"", b"", body)
                    seed = hashlib.sha256(f"{name}#{at}".encode()).hexdigest()
                    record_id = f"urn:uuid:{seed[:8]}-{seed[8:12]}-5{seed[13:16]}-a{seed[17:20]}-{seed[20:32]}"
                    rows.append((
                        record_id, header["url"], header["ip"], header["date"], head + gap, payload if payloads else None,
                        hashlib.sha256(payload).hexdigest(), len(payload),
                    ))
                yield _batch(rows, RECORD)

    return archives.select("path", "content").mapInArrow(run, RECORD)


def _batch(rows: list[tuple], fields: str) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "binary": pa.binary(), "long": pa.int64()}
    names, types = zip(*(f.split() for f in fields.split(", ")), strict=True)
    columns = zip(*rows, strict=True) if rows else [[] for _ in names]
    return pa.RecordBatch.from_arrays([pa.array(list(c), kinds[t]) for c, t in zip(columns, types, strict=True)], names=names)


def convert_archives(archives: DataFrame, path: str, records_per_file: int = 1_000) -> None:
    """Write the records of ARC files (path, content) as gzipped WARC files
    into the new folder ``path``.

    The first capture is the one with the earliest date, then the smallest
    record id. Digests are found first, so payloads move only once."""
    capture = F.struct("date", "id", "url")
    known = read_arc(archives, payloads=False).where(F.col("payload_bytes") >= LEAST_SHARED_BYTES)
    firsts = known.groupBy("digest").agg(F.min(capture).alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first")
    time = lambda c: F.concat_ws("", *(F.concat(F.substring(c, a, n), F.lit(x)) for a, n, x in ((1, 4, "-"), (5, 2, "-"), (7, 2, "T"), (9, 2, ":"), (11, 2, ":"), (13, 2, "Z"))))
    revisit = F.coalesce(F.col("first.id") != F.col("id"), F.lit(False)) & (F.col("payload_bytes") >= LEAST_SHARED_BYTES)
    block = F.when(revisit, F.col("head")).otherwise(F.concat("head", "payload"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit("<"), "id", F.lit(">"))),
        line("WARC-Date", time(F.col("date"))),
        line("WARC-Target-URI", F.col("url")),
        line("WARC-IP-Address", F.col("ip")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        line("WARC-Block-Digest", F.concat(F.lit("sha256:"), F.sha2("block", 256))),
        F.when(revisit, F.concat(
            line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            line("WARC-Refers-To", F.concat(F.lit("<"), "first.id", F.lit(">"))),
            line("WARC-Refers-To-Target-URI", F.col("first.url")),
            line("WARC-Refers-To-Date", time(F.col("first.date"))),
        )).otherwise(""),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.length("block").cast("string")),
        F.lit("\r\n"),
    )
    records = read_arc(archives).join(firsts, "digest", "left").withColumn("block", block)
    # Two line ends close a WARC record, so the text writer's separator completes each.
    records.select(F.concat(F.encode(header, "UTF-8"), "block").cast("string").alias("record")).write.option(
        "lineSep", "\r\n\r\n"
    ).option("compression", "gzip").option("maxRecordsPerFile", records_per_file).text(path)


WARC_RECORD = "id string, type string, url string, date string, refers_to string, declared_digest string, head string, payload binary"


#: Records of about this many bytes leave a task at once.
BATCH_BYTES = 16 << 20


def warc_records(file: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of every record, one at a time."""
    while line := file.readline():
        if not line.strip():  # blank lines close a record
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record at byte {file.tell() - len(line)}")
        header = {}
        while (line := file.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            header[name.strip().lower()] = value.strip()
        yield header, file.read(int(header["content-length"]))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Records of the WARC files in a folder: plain, gzipped as a whole, or
    with every record gzipped on its own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                file = io.BytesIO(content.as_buffer())
                if content.as_buffer()[:2].to_pybytes() == b"\x1f\x8b":
                    file = gzip.GzipFile(fileobj=file)
                rows, size = [], 0
                for header, block in warc_records(file):
                    head, _, payload = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
                    rows.append((
                        header["warc-record-id"].strip("<>"), header["warc-type"], header.get("warc-target-uri"), header.get("warc-date"),
                        header.get("warc-refers-to", "").strip("<>") or None, header.get("warc-payload-digest", "").removeprefix("sha256:"),
                        head.decode("utf-8", "replace"), payload,
                    ))
                    size += len(block)
                    if size > BATCH_BYTES:
                        yield _batch(rows, WARC_RECORD)
                        rows, size = [], 0
                yield _batch(rows, WARC_RECORD)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, WARC_RECORD)


def http_field(name: str) -> Column:
    """A field of the records' HTTP ``head``, null where it is missing or empty."""
    return F.nullif(F.regexp_extract("head", rf"(?im)^{name}:[\x20\t]*([^\r\n]*)", 1), F.lit(""))


def full_payloads(records: DataFrame, name: Column) -> DataFrame:
    """Per WARC record its ``name``, the size and SHA-256 of its full payload,
    its type, and for a revisit the name of the record that holds the payload.

    A revisit has no payload of its own: its digest is the declared one, its
    size that of the response it refers to."""
    response = F.col("type") == "response"
    index = stored(
        records.select(
            "id", "type", "refers_to", name.alias("name"), F.when(response, F.length("payload").cast("long")).alias("bytes"),
            F.when(response, F.sha2("payload", 256)).otherwise(F.col("declared_digest")).alias("digest"),
        ),
        "warc-index",
    )
    held = index.where("type = 'response'").select(F.col("id").alias("refers_to"), F.col("name").alias("target"), F.col("bytes").alias("held"))
    return index.join(held, "refers_to", "left").select(
        "name", F.coalesce("bytes", "held").alias("payload_bytes"), F.col("digest").alias("payload_digest"),
        F.col("type").alias("record_type"), F.col("target").alias("refers_to"),
    )
