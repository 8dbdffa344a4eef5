"""WARC archives as seekable Zstandard bundles.

Records are gathered into independently compressed frames; a seek table at the end of the
file gives the size of each. An index maps every record to its archive, frame and offset in
the frame, so one record is read by decompressing one frame. Repeated payloads are stored
once: later pages get revisit records.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.store import open_folder
from starmart.llm.text import texts
from starmart.session import work_dir

# Numbers of the seekable format: skippable frame of the table, and the end mark.
TABLE_MAGIC, END_MAGIC = 0x184D2A5E, 0x8F92EAB1
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _header(fields: dict[str, object]) -> bytes:
    """Header lines without those that have no value; line breaks in values become blanks."""
    return "".join(f"{name}: {re.sub(r'[\r\n]+', ' ', str(value))}\r\n" for name, value in fields.items() if value is not None).encode()


def record(page: object, url: str | None, payload: bytes, digest: str, refers_to: object, date: str) -> bytes:
    """A response record, or a revisit record without the payload if ``refers_to`` is given."""
    http = b"HTTP/1.1 200 OK\r\n" + _header({"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)}) + b"\r\n"
    block = http if refers_to is not None else http + payload
    return b"WARC/1.1\r\n" + _header({
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page}>",
        "WARC-Target-URI": url or f"urn:page:{page}",
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": None if refers_to is None else PROFILE,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }) + b"\r\n" + block + b"\r\n\r\n"


def parse(data: bytes) -> dict:
    """The fields of a record: ids, type, and the length and digest of the full payload."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    whole = fields["WARC-Type"] == "response"
    page = lambda name: fields[name][len("<urn:page:"):-1] if name in fields else None
    return {
        "page": page("WARC-Record-ID"), "record_type": fields["WARC-Type"], "refers_to": page("WARC-Refers-To"),
        "payload_bytes": len(payload) if whole else int(re.search(rb"Content-Length: (\d+)", http)[1]),
        "payload_digest": hashlib.sha256(payload).hexdigest() if whole else fields["WARC-Payload-Digest"][len("sha256:"):],
    }


class BundleWriter:
    """Writes records to frames of about ``frame_bytes`` and a seek table at the end."""

    def __init__(self, stream, frame_bytes: int):
        self.stream, self.frame_bytes = stream, frame_bytes
        self.compressor = zstandard.ZstdCompressor(level=3)
        self.frames: list[tuple[int, int]] = []
        self.held = bytearray()

    def add(self, data: bytes) -> tuple[int, int]:
        """Frame number and offset in the frame at which the record lies."""
        if self.held and len(self.held) + len(data) > self.frame_bytes:
            self.flush()
        self.held += data
        return len(self.frames), len(self.held) - len(data)

    def flush(self) -> None:
        if self.held:
            packed = self.compressor.compress(bytes(self.held))
            self.stream.write(packed)
            self.frames.append((len(packed), len(self.held)))
            self.held = bytearray()

    def close(self) -> None:
        self.flush()
        table = b"".join(struct.pack("<II", *frame) for frame in self.frames)
        self.stream.write(struct.pack("<II", TABLE_MAGIC, len(table) + 9) + table + struct.pack("<IBI", len(self.frames), 0, END_MAGIC))
        self.stream.close()


class BundleReader:
    """Reads single frames of a seekable bundle."""

    def __init__(self, source):
        self.source = source
        source.seek(source.size() - 9)
        count, _, magic = struct.unpack("<IBI", source.read(9))
        if magic != END_MAGIC:
            raise ValueError("not a seekable bundle")
        source.seek(source.size() - 9 - 8 * count)
        self.starts, at = [], 0
        for packed, size in struct.iter_unpack("<II", source.read(8 * count)):
            self.starts.append((at, packed, size))
            at += packed

    def frame(self, number: int) -> bytes:
        at, packed, size = self.starts[number]
        self.source.seek(at)
        return zstandard.ZstdDecompressor().decompress(self.source.read(packed), max_output_size=size)


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   least_bytes: int = 100, frame_bytes: int = 1 << 18, date: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """Write one record per page to archives in ``folder`` and return the stored index.

    Of pages with equal payloads of at least ``least_bytes``, the one with the least id gets a
    response record and the others revisit it; rows that repeat that id are responses too. A
    NULL page is an empty payload, a NULL id never refers to or is referred to. The index has
    ``id_col``, ``archive``, ``frame``, ``offset`` and ``length``. Archives of failed tasks stay
    in the folder but are not in the index.
    """
    spark = pages.sparkSession
    payload = F.coalesce(html_col, F.lit(""))
    digest = F.sha2(payload.cast("binary"), 256)
    small = pages.where((F.octet_length(payload) >= least_bytes) & F.col(id_col).isNotNull()).select(F.col(id_col).alias("_id"), digest.alias("_digest"))
    firsts = small.groupBy("_digest").agg(F.min("_id").alias("_first")).withColumnRenamed("_digest", "_of")
    repeats = small.join(firsts, (F.col("_digest") == F.col("_of")) & (F.col("_id") > F.col("_first"))).select("_id", "_digest", "_first").distinct()
    rows = (pages.select(F.col(id_col).alias("page"), F.col(url_col).cast("string").alias("url"), payload.alias("html"), digest.alias("digest"))
            .join(repeats, (F.col("page") == F.col("_id")) & (F.col("digest") == F.col("_digest")), "left")
            .select("page", "url", "html", "digest", F.col("_first").alias("refers_to")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = open_folder(folder)
        files.create_dir(path, recursive=True)
        name, bundle = f"pages-{TaskContext.get().taskAttemptId()}.warc.zst", None
        for batch in batches:
            bundle = bundle or BundleWriter(files.open_output_stream(f"{path}/{name}", compression=None), frame_bytes)
            places = []
            for page, url, html, digest, refers_to in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), texts(batch.column(2)),
                                                          batch.column(3).to_pylist(), batch.column(4).to_pylist(), strict=True):
                data = record(page, url, html, digest, refers_to, date)
                places.append((*bundle.add(data), len(data)))
            frame, offset, length = zip(*places, strict=True) if places else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([name] * len(places), pa.string()), pa.array(frame, pa.int64()),
                                              pa.array(offset, pa.int64()), pa.array(length, pa.int64())], [id_col, "archive", "frame", "offset", "length"])
        if bundle:
            bundle.close()

    id_type = pages.schema[id_col].dataType.simpleString()
    rows.mapInArrow(write, f"`{id_col}` {id_type}, archive string, frame long, offset long, length long").write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def read_archives(index: DataFrame, folder: str, id_col: str = "page_id") -> DataFrame:
    """Read the records that ``index`` lists: ``id_col``, ``payload_bytes``, ``payload_digest`` (SHA-256
    of the full payload), ``record_type`` and ``refers_to``. Each frame is decompressed once."""
    names = ["payload_bytes", "payload_digest", "record_type", "refers_to"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = open_folder(folder)
        archive = number = bundle = None
        data = b""
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                if row["archive"] != archive:
                    archive, number = row["archive"], None
                    bundle = BundleReader(files.open_input_file(f"{path}/{archive}"))
                if row["frame"] != number:
                    number, data = row["frame"], bundle.frame(row["frame"])
                fields = parse(data[row["offset"]:row["offset"] + row["length"]])
                if fields["page"] != str(row[id_col]):
                    raise ValueError(f"the index leads to record {fields['page']} for {row[id_col]}")
                found.append(fields)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f["payload_bytes"] for f in found], pa.int64()),
                 *(pa.array([f[n] for f in found], pa.string()) for n in names[1:])], [id_col, *names])

    id_type = index.schema[id_col].dataType.simpleString()
    rows = index.select(id_col, "archive", "frame", "offset", "length").repartition("archive", "frame").sortWithinPartitions("archive", "frame", "offset")
    records = rows.mapInArrow(read, f"`{id_col}` {id_type}, payload_bytes long, payload_digest string, record_type string, refers_to string")
    return records.withColumn("refers_to", F.col("refers_to").cast(id_type))


def archive_pages(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write all pages to archives (in ``folder``, or a new one in the shared work folder) and read them back."""
    folder = folder or work_dir(pages.sparkSession, "archives")
    return read_archives(write_archives(pages, folder), folder)
