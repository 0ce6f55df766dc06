"""Web archives in WARC format, compressed record by record with a shared dictionary.

Each task writes one ``.warc.zst`` file: a skippable frame that holds a
Zstandard dictionary, built from the file's own first records, and then one
frame per record. Pages whose payload an earlier page already has become
revisit records, which name that page instead of repeating its payload.

A table of the files that finished is written last. Readers follow this table,
so files left behind by failed or repeated tasks are never read.
"""

from __future__ import annotations

import base64
import io
import struct
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm.tables import stored, table
from furrow.session import fresh_folder

# Magic number of the skippable frame that holds the dictionary.
_DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 * 1024
SAMPLE_BYTES = 1024 * 1024
_ID = "urn:page:"


def _record(page_id, url, payload: bytes, digest: str, refers_to) -> bytes:
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{_ID}{'' if page_id is None else page_id}>",
        f"WARC-Target-URI: {' '.join((url or '').split())}",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        headers[3:3] = [f"WARC-Refers-To: <{_ID}{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A dictionary trained on the records, or their first bytes if they are too few."""
    if len(records) >= 16 and sum(map(len, records)) >= 8 * DICTIONARY_BYTES:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records, k=512, d=8)
    return zstandard.ZstdCompressionDict(b"".join(records)[:DICTIONARY_BYTES], dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
    for batch in batches:
        columns = [batch.column(c) for c in ("page_id", "url", "payload", "sha1", "refers_to")]
        for page_id, url, payload, sha1, refers_to in zip(*columns):
            digest = base64.b32encode(bytes.fromhex(sha1.as_py())).decode()
            yield _record(page_id.as_py(), url.as_py(), payload.as_py(), digest, refers_to.as_py())


def _write(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = _records(batches)
        sample, size = [], 0
        for record in records:
            sample.append(record)
            size += len(record)
            if size >= SAMPLE_BYTES:
                break
        if not sample:
            return
        task = TaskContext.get()
        files, root = pyarrow.fs.FileSystem.from_uri(folder)
        name = f"{task.partitionId():05d}-{task.taskAttemptId()}.warc.zst"
        dictionary = _dictionary(sample)
        compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary)
        count = 0
        with files.open_output_stream(f"{root}/{name}", compression=None) as out:
            data = dictionary.as_bytes()
            out.write(struct.pack("<II", _DICTIONARY_FRAME, len(data)) + data)
            for part in (sample, records):
                for record in part:
                    out.write(compressor.compress(record))
                    count += 1
        yield pa.RecordBatch.from_pydict({"file": [name], "records": [count]})

    return run


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Archive ``pages`` (page_id, url, html) under ``folder``, a URI that all
    executors can write to, and return the finished files (file, records).

    Of pages with equal payloads of at least ``least_bytes``, the one with the
    smallest page_id is archived whole. A null html is an empty payload. Rows
    without page_id are archived whole, and rows that repeat a page_id are
    archived each time. Other columns are ignored.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload")).withColumn("sha1", F.sha1("payload"))
    shared = (
        pages.where((F.octet_length("payload") >= least_bytes) & F.col("page_id").isNotNull())
        .groupBy("sha1")
        .agg(F.min("page_id").alias("first"), F.max("page_id").alias("last"))
        .where("first < last")
        .select("sha1", "first")
    )
    refers_to = F.when(F.col("page_id") != F.col("first"), F.col("first"))
    marked = pages.join(shared, "sha1", "left").withColumn("refers_to", refers_to)
    files, root = pyarrow.fs.FileSystem.from_uri(folder)
    files.create_dir(root, recursive=True)
    return stored(marked.select("page_id", "url", "payload", "sha1", "refers_to").mapInArrow(_write(folder), "file string, records long"), "archives")


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record of one archive."""
    magic, size = struct.unpack("<II", stream.read(8))
    if magic != _DICTIONARY_FRAME:
        raise ValueError("the archive does not start with a dictionary")
    decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(stream.read(size)))
    lines = io.BufferedReader(decompressor.stream_reader(stream, read_across_frames=True), 1 << 16)
    while lines.readline():
        headers = {}
        while (line := lines.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(": ")
            headers[name] = value
        block = lines.read(int(headers["Content-Length"]))
        lines.read(4)
        yield headers, block


def _read(folder: str):
    def number(header: str | None) -> int | None:
        digits = (header or "").removeprefix(f"<{_ID}").removesuffix(">")
        return int(digits) if digits else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = pyarrow.fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column("file").to_pylist():
                rows = []
                with files.open_input_stream(f"{root}/{name}", compression=None) as stream:
                    for headers, block in read_records(stream):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        size = int(http.rpartition(b"Content-Length: ")[2])
                        whole = headers["WARC-Type"] == "response"
                        rows.append((
                            number(headers["WARC-Record-ID"]), headers["WARC-Target-URI"], headers["WARC-Type"], size,
                            headers["WARC-Payload-Digest"].removeprefix("sha1:"), number(headers.get("WARC-Refers-To")), payload if whole else None,
                        ))
                        if len(rows) == 500:
                            yield _batch(rows)
                            rows = []
                yield _batch(rows)

    return run


_FIELDS = pa.schema([
    ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64()),
    ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary()),
])


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * len(_FIELDS)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _FIELDS)], schema=_FIELDS)


def read_archives(files: DataFrame, folder: str) -> DataFrame:
    """Every record of the listed files: page_id, url, record_type,
    payload_bytes and payload_digest (base-32 SHA-1) of the full payload,
    refers_to, and the payload itself, null in revisit records."""
    spread = files.select("file").repartition(max(1, files.count()), "file")
    return spread.mapInArrow(
        _read(folder),
        "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary",
    )


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages and list the records as read back."""
    folder = fresh_folder(spark, "warc")
    if "://" not in folder and not folder.startswith("file:"):
        folder = f"file://{folder}"
    files = write_archives(table(spark, root, "pages"), folder)
    return read_archives(files, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
