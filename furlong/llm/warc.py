"""Web archives with an index: write records, then read chosen ones by byte range.

Each task writes one archive file, every record compressed on its own. The
index has a row per record with file, offset, length, URL and digest. It is
stored before anything is read, so it names exactly the files that finished tasks
wrote. Reading sorts the selected index rows by place and merges neighbouring
records into one read.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.session import materialize, run_folder, ship_package
from furlong.sources.tables import read_table

INDEX = "page_id long, file string, offset long, length long, url string, digest string"
# Payloads of fewer bytes are always stored, never referred to.
LEAST_REVISIT = 0
# Records less than MERGE_GAP bytes apart are read together, up to MERGE_SIZE bytes.
MERGE_GAP = 64 << 10
MERGE_SIZE = 4 << 20
# Compressed bytes that one reading task takes; small selections are split further, over all cores.
TASK_BYTES, LEAST_TASK_BYTES = 128 << 20, 1 << 20


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI that every machine of the cluster can reach."""
    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(path)


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    name = uuid.uuid4().hex if page_id is None else page_id
    head = ["WARC/1.0", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{name}>", f"WARC-Date: {date}"]
    if url is not None:
        head.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if revisit:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    head += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if ": " in line)


def _number(record_id: str | None) -> int | None:
    name = (record_id or "").removeprefix("<urn:page:").removesuffix(">")
    return int(name) if name.lstrip("-").isdigit() else None


def write_archives(pages: DataFrame, folder: str, least_revisit: int = LEAST_REVISIT) -> DataFrame:
    """Write one record per row of (page_id, url, html) and return the index.

    Of pages with equal payloads of at least ``least_revisit`` bytes, the one with
    the smallest page_id is a response and the others refer to it. Null html
    is an empty payload. A null url is left out. Rows without a page_id are responses;
    rows that repeat a page_id and payload have the same type. Other columns are ignored.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches):
        path = f"{folder}/{uuid.uuid4().hex}.warc.gz"       # a repeated task writes a file of its own
        system, target = _open(path)
        out, offset = None, 0
        for batch in batches:
            rows = []
            for row in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "html", "refers_to"))):
                payload = (row[2] or "").encode()
                digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                packer = zlib.compressobj(1, zlib.DEFLATED, 31)
                record = packer.compress(_record(row[0], row[1], payload, digest, row[3], date)) + packer.flush()
                if out is None:
                    system.create_dir(target.rsplit("/", 1)[0], recursive=True)
                    out = system.open_output_stream(target, compression=None)
                out.write(record)
                rows.append((row[0], path, offset, len(record), row[1], digest))
                offset += len(record)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()))],
                                                 ["page_id", "file", "offset", "length", "url", "digest"])
        if out is not None:
            out.close()

    ship_package(pages.sparkSession)
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), html.alias("html"), F.sha1(html.cast("binary")).alias("sha1"))
    keys = rows.filter(F.octet_length("html") >= least_revisit).select("page_id", "sha1")
    first = keys.groupBy("sha1").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last")).filter("last > refers_to")
    revisits = keys.join(first.drop("last"), "sha1").filter("page_id > refers_to").distinct()
    index = rows.join(revisits, ["page_id", "sha1"], "left").select("page_id", "url", "html", "refers_to").mapInArrow(write, INDEX)
    return materialize(index)


def _ranges(rows: list[tuple]) -> Iterator[list[tuple]]:
    """Neighbouring index rows (file, offset, length) to be read together."""
    group: list[tuple] = []
    for row in rows:
        if group and (row[0] != group[0][0] or row[1] - (group[-1][1] + group[-1][2]) > MERGE_GAP or row[1] + row[2] - group[0][1] > MERGE_SIZE):
            yield group
            group = []
        group.append(row)
    if group:
        yield group


def read_records(selected: DataFrame) -> DataFrame:
    """The records of the selected index rows.

    Gives page_id, url, record_type, refers_to, payload_bytes, payload_digest and the
    payload (null for revisits). The digest of a response is computed from what was read.
    """
    schema = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload string"

    def read(batches):
        name = source = None
        for batch in batches:
            for group in _ranges(list(zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "length"))))):
                if group[0][0] != name:
                    name = group[0][0]
                    system, path = _open(name)
                    source = system.open_input_file(path)
                start = group[0][1]
                data = source.read_at(group[-1][1] + group[-1][2] - start, start)
                rows = []
                for _, offset, length in group:
                    head, http, payload = zlib.decompress(data[offset - start:offset - start + length], 31)[:-4].split(b"\r\n\r\n", 2)
                    fields, size = _fields(head), int(_fields(http)["Content-Length"])
                    revisit = fields["WARC-Type"] == "revisit"
                    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else base64.b32encode(hashlib.sha1(payload).digest()).decode()
                    rows.append((_number(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), fields["WARC-Type"],
                                 _number(fields.get("WARC-Refers-To")), size if revisit else len(payload), digest, None if revisit else payload.decode()))
                kinds = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)],
                                                 ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"])

    ship_package(selected.sparkSession)
    # The index is small, whatever the archives hold, so the number of tasks follows the bytes to read.
    size = selected.agg(F.sum("length")).first()[0] or 1
    tasks = max(-(-size // TASK_BYTES), min(selected.sparkSession.sparkContext.defaultParallelism, -(-size // LEAST_TASK_BYTES)))
    return (selected.select("file", "offset", "length").repartitionByRange(tasks, "file", "offset")
            .sortWithinPartitions("file", "offset").mapInArrow(read, schema))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page and list what the archives hold."""
    index = write_archives(read_table(spark, tables_dir, "pages"), run_folder(spark, "archives"))
    return read_records(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
