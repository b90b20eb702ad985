"""Web pages as WARC archives of separately compressed records that share a Zstandard dictionary.

Each task writes one archive. It trains a dictionary on its first records and stores it in a skippable
frame at the front; every record is a frame of its own. Pages whose payload was archived before are
written as revisit records that refer to the page holding the payload.

Archives are committed by Spark's text writer, so they land on any file system and survive retried
tasks. Its line separator is an empty skippable frame, which Zstandard readers pass over.
"""

from __future__ import annotations

import io
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.tables import read_table
from rivulet.session import new_run_dir

DICTIONARY_MAGIC = 0x184D2A5D
EMPTY_FRAME = struct.pack("<II", 0x184D2A50, 0).decode("ascii")
SAMPLE_BYTES = 1_000_000
DICTIONARY_BYTES = 64_000
LEAST_SHARED = 100
RECORDS = ("record_id string, type string, target_uri string, refers_to string, payload_digest string, "
           "payload_length long, payload binary")


def _record(page: dict, date: str) -> bytes:
    payload = page["payload"] or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = page["refers_to"] is not None
    # A line break in an address would end its header.
    uri = "".join((page["url"] or "about:blank").split())
    head = [f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{page['id']}>",
            f"WARC-Date: {date}", f"WARC-Target-URI: {uri}", f"WARC-Payload-Digest: sha256:{page['digest']}",
            "Content-Type: application/http; msgtype=response"]
    if revisit:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <urn:page:{page['refers_to']}>"]
    block = http if revisit else http + payload
    head += [f"Content-Length: {len(block)}"]
    return ("WARC/1.1\r\n" + "\r\n".join(head) + "\r\n\r\n").encode() + block + b"\r\n\r\n"


def _compressed(records: Iterator[bytes]) -> Iterator[bytes]:
    """The dictionary's frame, if the first records make one, then a frame for each record."""
    sample, size = [], 0
    for record in records:
        sample.append(record)
        size += len(record)
        if size >= SAMPLE_BYTES:
            break
    if not sample:
        return
    dictionary = None
    try:
        dictionary = zstandard.train_dictionary(min(DICTIONARY_BYTES, size // 8), sample, k=256, d=8)
    except (zstandard.ZstdError, ValueError):
        pass  # too few or too short records to learn from: the archive has no dictionary
    if dictionary:
        body = dictionary.as_bytes()
        yield struct.pack("<II", DICTIONARY_MAGIC, len(body)) + body
    pack = zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_checksum=True).compress
    yield from map(pack, sample)
    yield from map(pack, records)


def with_originals(pages: DataFrame, id_column: str = "page_id", payload_column: str = "html",
                   url_column: str = "url") -> DataFrame:
    """``id``, ``url``, ``payload``, ``digest`` and ``refers_to``: the smallest id with an equal payload.

    ``refers_to`` is null for that page itself, for payloads under 100 bytes and for payloads held once.
    Copies are counted per task before digests meet; only digests seen twice are joined back.
    """
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).cast("string").alias("url"),
                        F.coalesce(F.col(payload_column).cast("string"), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    shared = (rows.filter(F.length("payload") >= LEAST_SHARED).groupBy("digest")
              .agg(F.min("id").alias("original"), F.count("*").alias("copies")).filter("copies > 1").drop("copies"))
    return (rows.join(shared, "digest", "left")
            .select("id", "url", "payload", "digest", F.expr("nullif(original, id)").alias("refers_to")))


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", id_column: str = "page_id",
                   payload_column: str = "html", url_column: str = "url") -> None:
    """Write one WARC record per page to new archives at ``path``.

    A null or empty payload is archived as an empty response. Rows that repeat an id are each written; only
    other ids' copies become revisits. ``date`` is the capture time given to every record.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (_record({name: batch.column(name)[row].as_py() for name in batch.schema.names}, date)
                   for batch in batches for row in range(batch.num_rows))
        for frame in _compressed(records):
            yield pa.RecordBatch.from_pydict({"frame": pa.array([frame], pa.binary())})

    frames = with_originals(pages, id_column, payload_column, url_column).mapInArrow(run, "frame binary")
    frames.select(F.col("frame").cast("string").alias("value")).write.option("lineSep", EMPTY_FRAME).text(path)


def parse_archive(data: bytes) -> Iterator[dict]:
    """Records of one archive, in order."""
    magic, size = struct.unpack_from("<II", data) if len(data) >= 8 else (0, 0)
    dictionary = zstandard.ZstdCompressionDict(data[8:8 + size]) if magic == DICTIONARY_MAGIC else None
    source = zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(data, read_across_frames=True)
    with io.BufferedReader(source, 1 << 16) as stream:
        while stream.readline():
            head = {}
            while line := stream.readline().strip():
                name, _, value = line.decode().partition(": ")
                head[name] = value
            block = stream.read(int(head["Content-Length"]))
            stream.read(4)
            http, _, payload = block.partition(b"\r\n\r\n")
            lengths = [int(x.split(b": ")[1]) for x in http.split(b"\r\n") if x.startswith(b"Content-Length: ")]
            yield {"record_id": head["WARC-Record-ID"], "type": head["WARC-Type"], "target_uri": head["WARC-Target-URI"],
                   "refers_to": head.get("WARC-Refers-To"), "payload_digest": head["WARC-Payload-Digest"],
                   "payload_length": lengths[0], "payload": payload if head["WARC-Type"] == "response" else None}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives at ``path``; a revisit has the digest and length, but no payload."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column("content"):
                rows, size = [], 0
                for record in parse_archive(archive.as_py()):
                    rows.append(record)
                    size += len(record["payload"] or b"")
                    if size > SAMPLE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([(f.split()[0], {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[f.split()[1]])
                        for f in RECORDS.split(", ")])
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("content").mapInArrow(run, RECORDS)


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive every page, read the archives back, and report each page's record and payload digest."""
    path = new_run_dir(spark, "archives") + "/warc"
    write_archives(read_table(spark, base_dir, "pages"), path)
    number = lambda column: F.regexp_extract(column, r"^<urn:page:(-?\d+)>$", 1).cast("long")
    digest = F.coalesce(F.sha2("payload", 256), F.substring_index("payload_digest", ":", -1))
    return read_archives(spark, path).select(
        number("record_id").alias("page_id"), F.coalesce(F.length("payload"), "payload_length").cast("long").alias("payload_bytes"),
        digest.alias("payload_digest"), F.col("type").alias("record_type"), number("refers_to").alias("refers_to"))
