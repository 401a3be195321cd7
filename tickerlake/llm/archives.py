"""Web archives (WARC): written by parallel tasks, read back in byte ranges.

Every record is a gzip member of its own. A reading task gets a range of a
file, looks for the magic bytes of gzip, accepts a candidate only if it
decodes to the head of a WARC record, and owns the records that start in its
range. A large archive is thus read by many tasks without an index.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm.storage import stored

MAGIC = b"\x1f\x8b\x08"
#: A revisit keeps the head of the reply and leaves out the payload it shares.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNK = 1 << 20
RECORD_SCHEMA = "record_id string, record_type string, url string, refers_to string, payload_digest string, payload_bytes long, payload binary"


def encode_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One compressed record; with ``refers_to``, a revisit of that page's payload."""
    revisit = refers_to is not None
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head if revisit else head + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or ""),
        "WARC-Payload-Digest": "sha1:" + hashlib.sha1(payload).hexdigest(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if revisit:
        fields |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    text = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(text.encode("utf-8", "replace") + block + b"\r\n\r\n") + packer.flush()


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines) if k}


def decode_record(data: bytes) -> dict:
    """The columns of ``RECORD_SCHEMA`` for an uncompressed record."""
    head, _, block = data.partition(b"\r\n\r\n")
    fields = _fields(head)
    block = block[: int(fields.get("content-length", len(block)))]
    payload, size = block, len(block)
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        size = int(_fields(http).get("content-length", len(payload)))
    kind = fields.get("warc-type")
    return {
        "record_id": fields.get("warc-record-id", "").strip("<>"),
        "record_type": kind,
        "url": fields.get("warc-target-uri"),
        "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
        "payload_digest": fields.get("warc-payload-digest", "").rpartition(":")[2] or None,
        "payload_bytes": size if kind == "revisit" else len(payload),
        "payload": None if kind == "revisit" else payload,
    }


def _write(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        task = TaskContext.get()
        # A repeated attempt writes the same records, and its file replaces the earlier one whole.
        final = f"{root}/part-{task.partitionId():06d}.warc.gz"
        draft = f"{final}.{uuid.uuid4().hex}"
        written = size = 0
        out = None
        for batch in batches:
            for page_id, url, html, refers_to in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "html", "refers_to"))):
                out = out or files.open_output_stream(draft, compression=None)
                record = encode_record(page_id, url, html or b"", refers_to, date)
                out.write(record)
                written, size = written + 1, size + len(record)
        if out:
            out.close()
            files.move(draft, final)
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{final.rpartition('/')[2]}"], "length": [size], "records": [written]})

    return run


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 1000, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write a record for every page (``page_id``, ``url``, ``html``) into new archives in ``folder``.

    Among pages of equal payload (``html`` in UTF-8, empty for NULL) of at
    least ``min_revisit_bytes`` bytes, the one with the largest ``page_id``
    keeps it and the others become revisits that refer to it. Returns the files
    (``path``, ``length``, ``records``). An empty table writes none.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    slim = pages.select("page_id", F.sha1(payload).alias("digest"), F.octet_length(payload).alias("n")).where(F.col("n") >= min_revisit_bytes)
    slim = stored(slim.select("page_id", "digest"), "payload-digests")
    shared = slim.groupBy(F.col("digest").alias("_digest")).agg(F.max("page_id").alias("refers_to"), F.count("*").alias("copies")).where("copies > 1")
    revisits = (
        slim.join(shared, F.col("digest") == F.col("_digest"))
        .where(~F.col("page_id").eqNullSafe(F.col("refers_to")) & F.col("refers_to").isNotNull())
        .select(F.col("page_id").alias("_page"), F.col("digest").alias("_digest"), "refers_to")
        .distinct()
    )
    rows = pages.select("page_id", "url", payload.alias("html"), F.sha1(payload).alias("digest"))
    marked = rows.join(revisits, F.col("page_id").eqNullSafe(F.col("_page")) & (F.col("digest") == F.col("_digest")), "left")
    return stored(
        marked.select("page_id", "url", "html", "refers_to").mapInArrow(_write(folder, date), "path string, length long, records long"),
        "archive-files",
    )


def _decoded(source, at: int) -> tuple[bytes, int] | None:
    """The record that starts at ``at`` and where the next member may begin; None if there is no record."""
    source.seek(at)
    unpacker, data, used = zlib.decompressobj(31), [], 0
    while not unpacker.eof:
        chunk = source.read(CHUNK if data else 1 << 14)
        if not chunk:
            return None
        used += len(chunk)
        try:
            data.append(unpacker.decompress(chunk))
        except zlib.error:
            return None
        if len(data) == 1 and not data[0].startswith(b"WARC/"):
            return None
    return b"".join(data), at + used - len(unpacker.unused_data)


def records_in_range(source, start: int, end: int) -> Iterator[bytes]:
    """The uncompressed records of an open archive that begin in [start, end)."""
    at = start
    while at < end:
        if found := _decoded(source, at):
            yield found[0]
            at = found[1]
            continue
        at += 1
        while at < end:  # the next magic bytes that begin inside the range
            source.seek(at)
            window = source.read(min(CHUNK, end - at) + len(MAGIC) - 1)
            hit = window.find(MAGIC)
            if hit >= 0:
                at += hit
                break
            at += max(1, len(window) - len(MAGIC) + 1)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(n, {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[k]) for n, k in (c.split() for c in RECORD_SCHEMA.split(", "))])
    for batch in batches:
        for part in batch.to_pylist():
            files, path = fs.FileSystem.from_uri(part["path"])
            rows, held = [], 0
            with files.open_input_file(path) as source:
                for data in records_in_range(source, part["start"], part["end"]):
                    rows.append(decode_record(data))
                    held += len(data)
                    if held > 16 * CHUNK:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)


def read_archives(files: DataFrame, range_bytes: int = 4 << 20) -> DataFrame:
    """The records (``RECORD_SCHEMA``) of archives given as ``path`` and ``length``.

    Tasks share out ranges of ``range_bytes``. A revisit has no payload of its
    own, but its digest and its size. Bytes between records are passed over, as
    is a damaged record.
    """
    starts = F.sequence(F.lit(0).cast("long"), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(range_bytes).cast("long"))
    ranges = files.select("path", "length", F.explode(starts).alias("start")).select(
        "path", "start", F.least(F.col("start") + range_bytes, "length").alias("end")
    )
    # With a number of its own, adaptive execution does not merge the few small rows into one task.
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return ranges.repartition(tasks, "path", "start").mapInArrow(_read, RECORD_SCHEMA)


def find_archives(spark: SparkSession, folder: str) -> DataFrame:
    """``path`` and ``length`` of the archives in a folder, for ``read_archives``."""
    found = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder)
    return found.select(F.regexp_replace("path", "^file:/(?!/)", "file:///").alias("path"), "length")
