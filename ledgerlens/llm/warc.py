"""WARC archives with one Zstandard frame per record and the dictionary in front.

An archive starts with a skippable frame that carries the compression
dictionary; each following frame is one whole WARC record.  A reader therefore
needs nothing but the file, and a broken record harms no other.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.tables import materialise, read
from ledgerlens.session import run_dir, ship_by_value

SKIPPABLE = 0x184D2A5D.to_bytes(4, "little")
SMALLEST_REVISIT = 100  # bytes from which a repeated payload is stored once


def _open(path: str) -> tuple[pa.fs.FileSystem, str]:
    """The file system of ``path``; a URI with one slash gets the three it needs."""
    if path.startswith("file:/") and not path.startswith("file://"):
        path = "file://" + path.removeprefix("file:")
    return pa.fs.FileSystem.from_uri(path)


def train_dictionary(payloads: list[bytes], size: int = 65536) -> bytes:
    """A dictionary for small records; empty if the samples are too few or too alike to train on."""
    samples = [p[:4096] for p in payloads if len(p) >= 8]
    try:
        return zstandard.train_dictionary(size, samples).as_bytes() if len(samples) >= 16 else b""
    except zstandard.ZstdError:
        return b""


def record(headers: dict[str, object], payload: bytes) -> bytes:
    """One WARC record; Content-Length is added."""
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in headers.items()), f"Content-Length: {len(payload)}", "", ""]
    return "\r\n".join(lines).encode() + payload + b"\r\n\r\n"


def parse(data: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and payload of one record; ValueError if its form, length or digest is wrong."""
    head, found, body = data.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8").split("\r\n")
    headers = dict(line.split(": ", 1) for line in lines)
    if not found or version != "WARC/1.1" or not {"WARC-Type", "WARC-Record-ID", "WARC-Date"} <= headers.keys():
        raise ValueError("not a WARC record")
    length = int(headers["Content-Length"])
    if length < 0 or len(body) != length + 4 or body[length:] != b"\r\n\r\n":
        raise ValueError(f"record of {len(body) - 4} bytes says {length}")
    payload = body[:length]
    if headers["WARC-Type"] == "response" and headers["WARC-Payload-Digest"] != "sha256:" + hashlib.sha256(payload).hexdigest():
        raise ValueError("payload differs from its digest")
    return headers, payload


def write_archive(path: str, records: Iterator[bytes], dictionary: bytes = b"") -> int:
    """Write records to a new archive; returns how many."""
    system, name = _open(path)
    system.create_dir(name.rpartition("/")[0], recursive=True)
    shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    compressor = zstandard.ZstdCompressor(level=3, dict_data=shared, write_checksum=True)
    n = 0
    with system.open_output_stream(name, compression=None) as out:
        out.write(SKIPPABLE + len(dictionary).to_bytes(4, "little") + dictionary)
        for data in records:
            out.write(compressor.compress(data))
            n += 1
    return n


def read_archive(path: str, chunk: int = 1 << 20) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and payloads of an archive's records, one frame at a time."""
    system, name = _open(path)
    with system.open_input_stream(name, compression=None) as file:
        if file.read(4) != SKIPPABLE:
            raise ValueError(f"{path} doesn't start with a dictionary frame")
        size = int.from_bytes(file.read(4), "little")
        dictionary = file.read(size)
        if len(dictionary) != size:
            raise ValueError(f"{path} ends within its dictionary")
        if dictionary[:4] == zstandard.FRAME_HEADER:
            dictionary = zstandard.ZstdDecompressor().decompress(dictionary)
        decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        rest = b""
        while rest := rest or file.read(chunk):
            frame, parts = decompressor.decompressobj(), []
            while not frame.eof:
                if not rest and not (rest := file.read(chunk)):
                    raise ValueError(f"{path} ends within a record")
                parts.append(frame.decompress(rest))
                rest = frame.unused_data
            yield parse(b"".join(parts))


def _revisits(pages: DataFrame) -> DataFrame:
    """page_id, digest and refers_to of pages whose payload a page with a smaller page_id has."""
    digests = materialise(pages.where("digest is not null").select("page_id", "digest"), "payload-digests")
    first = materialise(digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n"))
                        .where("n > 1").drop("n"), "repeated-payloads")
    return digests.join(first, "digest").where("page_id <> refers_to").select("page_id", "digest", "refers_to").distinct()


def archive_pages(pages: DataFrame, folder: str, sample_rows: int = 500) -> DataFrame:
    """Write one record per page into archives below ``folder``; returns their paths and record counts.

    Of pages with equal payloads of 100 bytes or more, the one with the smallest
    page_id is written in full and the others as revisits of it.  NULL html is
    an empty payload, a NULL url an empty address.  A repeated row gets a record
    each time, of the same type.  ``sample_rows`` bounds the
    pages that the dictionary is trained on.  Each attempt at a task writes a
    file of its own and only finished ones are returned, so retries do no harm.
    """
    pages = pages.select(F.col("page_id").cast("long"), F.coalesce("url", F.lit("")).alias("url"),
                         F.coalesce("html", F.lit("")).alias("html"))
    sample = pages.orderBy(F.xxhash64("page_id"), "page_id").select("page_id").limit(sample_rows)
    payloads = pages.join(F.broadcast(sample), "page_id", "left_semi").select(F.substring("html", 1, 4096).alias("html"))
    dictionary = train_dictionary([r["html"].encode() for r in payloads.collect()])

    def write(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def records() -> Iterator[bytes]:
            for part in parts:
                for page_id, url, html, refers_to in part.itertuples(index=False):
                    payload = html.encode("utf-8", "surrogatepass")
                    revisit = refers_to == refers_to and refers_to is not None
                    headers = {"WARC-Type": "revisit" if revisit else "response",
                               "WARC-Record-ID": f"<urn:page:{page_id}>", "WARC-Date": "1970-01-01T00:00:00Z",
                               "WARC-Target-URI": " ".join(url.split()),
                               "WARC-Payload-Digest": "sha256:" + hashlib.sha256(payload).hexdigest(),
                               "WARC-Payload-Length": len(payload)}
                    if revisit:
                        headers["WARC-Refers-To"] = f"<urn:page:{int(refers_to)}>"
                    yield record(headers, b"" if revisit else payload)

        path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        yield pd.DataFrame({"path": [path], "records": [write_archive(path, records(), dictionary)]})

    payload = F.encode("html", "UTF-8")
    pages = pages.withColumn("digest", F.when(F.length(payload) >= SMALLEST_REVISIT, F.sha2(payload, 256)))
    marked = pages.join(_revisits(pages), ["page_id", "digest"], "left").select("page_id", "url", "html", F.col("refers_to").cast("string"))
    return materialise(marked.mapInPandas(write, "path string, records long"), "archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """One row per record of the archives in column ``path``: its headers and payload, checked.

    Each archive is read by a task of its own, as far as their paths spread evenly.
    """
    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (path for part in parts for path in part["path"]):
            rows, held = [], 0
            for headers, payload in read_archive(path):
                number = {k: v.removeprefix("<urn:page:").removesuffix(">") for k, v in headers.items()}
                rows.append((int(number["WARC-Record-ID"]), headers["WARC-Type"], headers["WARC-Target-URI"],
                             number.get("WARC-Refers-To"), headers["WARC-Payload-Digest"].removeprefix("sha256:"),
                             int(headers["WARC-Payload-Length"]), payload))
                held += len(payload)
                if held > 1 << 24:
                    yield pd.DataFrame(rows, columns=names)
                    rows, held = [], 0
            if rows:
                yield pd.DataFrame(rows, columns=names)

    schema = ("page_id long, record_type string, url string, refers_to string, payload_digest string, "
              "payload_bytes long, payload binary")
    names = [column.split()[0] for column in schema.split(", ")]
    full = archives.where("records > 0")
    # A stated number of partitions is kept, where adaptive execution would join such short rows into one.
    return (full.repartitionByRange(max(1, full.count()), "path").mapInPandas(run, schema)
            .withColumn("refers_to", F.col("refers_to").cast("long")))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back and list their records."""
    archives = archive_pages(read(spark, folder, "pages"), run_dir(spark, "warc"))
    return read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


ship_by_value(__name__)
