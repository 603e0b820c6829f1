"""Legacy web archives: read ARC files, convert them to WARC, read WARC files.

ARC headers are lines whose fields depend on the version that the file's first
record declares; bodies are taken by their declared length.  WARC identifiers,
timestamps, types and digests are derived from them, so converting the same
archive again gives the same records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from chirpcorpus.llm.common import written

#: Fields of an ARC header line after the URL, by file version.
ARC_FIELDS = {
    "1": ("ip", "date", "content_type", "length"),
    "2": ("ip", "date", "content_type", "result_code", "checksum", "location", "offset", "filename", "length"),
}
#: URL scheme of the record that describes its ARC file.
ABOUT = "filedesc://"
END = b"\r\n\r\n"
#: Profile of records whose payload is stored elsewhere.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Bytes of records handed to Spark at a time.
BATCH_BYTES = 1 << 23

ARC_SCHEMA = (
    "record_id string, uri string, ip string, date string, content_type string, head binary, payload binary, "
    "payload_bytes long, payload_digest string"
)
WARC_SCHEMA = (
    "record_id string, record_type string, uri string, date string, refers_to string, head string, "
    "payload binary, payload_bytes long, payload_digest string"
)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _opened(content: bytes) -> BinaryIO:
    """An archive's bytes as a stream, decompressed piece by piece as it is read."""
    stream = io.BytesIO(content)
    if content[:2] != b"\x1f\x8b":
        return stream
    # The outer buffer spares a call into the decompressor for every header line.
    return io.BufferedReader(gzip.GzipFile(fileobj=stream), 1 << 20)


def _block(stream: BinaryIO, length: int, archive: str, at: int) -> bytes:
    block = stream.read(length)
    if len(block) < length:
        raise ValueError(f"{archive}: record at byte {at} ends early")
    return block


def _split_http(block: bytes) -> tuple:
    """HTTP head (with its closing blank line) and payload; without a head all is payload."""
    at = block.find(END)
    return (block[: at + 4], block[at + 4 :]) if block.startswith(b"HTTP/") and at >= 0 else (b"", block)


def arc_records(stream: BinaryIO, archive: str) -> Iterator[tuple]:
    """Records of one ARC file, as in ``ARC_SCHEMA``."""
    version, at = "1", 0
    while raw := stream.readline():
        line = raw.decode("utf-8", "replace").rstrip("\r\n")
        if line:
            block = _block(stream, int(line.rsplit(" ", 1)[1]), archive, at)
            if line.startswith(ABOUT):
                # The record about the archive states the version of all header lines, its own included.
                version = block[:1].decode()
            names = ARC_FIELDS[version]
            uri, *values = line.rsplit(" ", len(names))
            fields = dict(zip(names, values))
            head, payload = _split_http(block)
            d = fields["date"]
            date = f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"
            record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{archive}#{at}')}>"
            digest = payload_digest(payload)
            yield record_id, uri, fields["ip"], date, fields["content_type"], head, payload, len(payload), digest
        at = stream.tell()


def warc_records(stream: BinaryIO, archive: str) -> Iterator[tuple]:
    """Records of all types of one WARC file, as in ``WARC_SCHEMA``; fields that a record does not have are null.

    The digest of a payload is computed where the record states none or uses another kind.
    """
    while first := stream.readline():
        at = stream.tell() - len(first)
        if not first.strip():
            continue
        fields = {}
        while line := stream.readline().decode("utf-8", "replace").strip():
            name, _, value = line.partition(":")
            fields[name.lower()] = value.strip()
        head, payload = _split_http(_block(stream, int(fields["content-length"]), archive, at))
        stated = fields.get("warc-payload-digest", "")
        digest = stated.removeprefix("sha1:") if stated.startswith("sha1:") else payload_digest(payload)
        if fields["warc-type"] == "response" and payload_digest(payload) != digest:
            raise ValueError(f"{archive}: payload of {fields['warc-record-id']} does not match its digest")
        yield (
            fields["warc-record-id"],
            fields["warc-type"],
            fields.get("warc-target-uri"),
            fields["warc-date"],
            fields.get("warc-refers-to"),
            head.decode("utf-8", "replace"),
            payload,
            len(payload),
            digest,
        )


def _read(spark: SparkSession, path: str, records, schema: str, with_payload: bool) -> DataFrame:
    names = [field.split()[0] for field in schema.split(", ")]

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive, content in zip(batch["path"], batch["content"]):
                rows, size = [], 0
                for record in records(_opened(content), archive.rsplit("/", 1)[-1]):
                    rows.append(record)
                    size += record[names.index("payload_bytes")]
                    if size > BATCH_BYTES:
                        yield frame(rows)
                        rows, size = [], 0
                yield frame(rows)

    def frame(rows: list) -> pd.DataFrame:
        out = pd.DataFrame(rows, columns=names)
        return out if with_payload else out.assign(payload=None)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInPandas(parse, schema)


def read_arc(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Records of the ARC files (plain or gzip) in a folder; ``payload`` is null unless asked for."""
    return _read(spark, path, arc_records, ARC_SCHEMA, with_payload)


def read_warc(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Records of the WARC files (plain or gzip) in a folder; response payloads are checked against their digests."""
    return _read(spark, path, warc_records, WARC_SCHEMA, with_payload)


@F.pandas_udf(BinaryType())
def gzip_members(records: pd.Series) -> pd.Series:
    """Each record as a gzip member of its own, without the zero byte that ends it.

    A member ends with its content's length, lowest byte first, so the last byte
    is zero for all records below 16 MB.  A larger one is followed by an empty member.
    """
    def member(record: bytes) -> bytes:
        packed = gzip.compress(record, compresslevel=zlib.Z_BEST_SPEED, mtime=0)
        return (packed if packed[-1] == 0 else packed + gzip.compress(b"", mtime=0))[:-1]

    return records.map(member)


def convert_arc(spark: SparkSession, arc_path: str, warc_path: str, rank: Column) -> None:
    """Write the records of ARC files as WARC files, each record as a gzip member, so readers can start at any record.

    Of HTTP records with equal payloads, empty ones included, the one with the
    largest ``rank`` (a column over ``read_arc``'s columns) becomes the
    response; the others become revisits that refer to it.  The record about the
    archive becomes ``warcinfo``, and all other records without an HTTP head, such
    as name lookups, become ``resource`` records of their own content type.
    """
    http = F.octet_length("head") > 0
    group = F.max(F.struct(rank.alias("rank"), "record_id", "uri", "date")).alias("first")
    repeated = written(
        read_arc(spark, arc_path, with_payload=False)
        .where(http)
        .groupBy("payload_digest")
        .agg(group, F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select("payload_digest", "first"),
        "repeated-payloads",
    )
    records = read_arc(spark, arc_path).join(repeated, "payload_digest", "left")
    revisit = http & F.coalesce(F.col("first.record_id") != F.col("record_id"), F.lit(False))
    about = F.col("uri").startswith(ABOUT)
    kind = F.when(revisit, "revisit").when(http, "response").when(about, "warcinfo").otherwise("resource")
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    body = F.when(revisit, F.col("head")).otherwise(F.concat("head", "payload"))
    refers = F.concat(
        line("WARC-Profile", F.lit(REVISIT_PROFILE)),
        line("WARC-Refers-To", F.col("first.record_id")),
        line("WARC-Refers-To-Target-URI", F.col("first.uri")),
        line("WARC-Refers-To-Date", F.col("first.date")),
    )
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", kind),
        line("WARC-Record-ID", F.col("record_id")),
        line("WARC-Date", F.col("date")),
        F.when(about, line("WARC-Filename", F.substring_index("uri", "//", -1))).otherwise(
            F.concat(line("WARC-Target-URI", F.col("uri")), line("WARC-IP-Address", F.col("ip")))
        ),
        F.when(revisit, refers).otherwise(F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        line("Content-Type", F.when(http, "application/http; msgtype=response").otherwise(F.col("content_type"))),
        line("Content-Length", F.octet_length(body).cast("string")),
        F.lit("\r\n"),
        body.cast("string"),
        F.lit("\r\n\r\n"),
    )
    # The text writer ends each row with the line separator: here the zero byte that completes the member.
    members = records.select(gzip_members(record.cast("binary")).cast("string").alias("value"))
    members.write.option("lineSep", "\0").text(warc_path)


def with_responses(records: DataFrame) -> DataFrame:
    """WARC records joined with the response each of them refers to: column ``response`` is null for responses."""
    responses = records.where("record_type = 'response'").select(
        F.col("record_id").alias("refers_to"), F.struct("head", "uri", "payload_bytes").alias("response")
    )
    return records.join(responses, "refers_to", "left")
