"""Write crawled pages as WARC archives, normalise archives, and read records by offset.

Archives that are one gzip stream can only be read from the start.  The normaliser
inflates such a file once, rewrites every record as a gzip member of its own and
writes an index of their offsets beside the file, after which any record can be
read alone.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.storage import stored

ARCHIVE_BYTES = 256 << 20
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
INDEX_SCHEMA = "path string, offset long, length long, record_id string, record_type string"


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI in any store that all machines reach."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1, as WARC headers state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int, url: str | None, payload: bytes | None, digest: str, payload_bytes: int,
                refers_to: int | None, date: str) -> bytes:
    """One record: the page's response, or a revisit that names an earlier one."""
    revisit = refers_to is not None
    body = HTTP_HEAD if revisit else HTTP_HEAD + payload
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe="%/:=&?~#+!$,;'@()*[]") if url else f"urn:page:{page_id}",
        "WARC-Payload-Digest": f"sha1:{digest}",
        "X-Payload-Length": str(payload_bytes),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(body)),
    }
    if revisit:
        head["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + body + b"\r\n\r\n"


def read_record(stream) -> tuple[dict[str, str], bytes, bytes] | None:
    """Headers, block and the whole record at the stream's place; None at its end."""
    version = stream.readline()
    if not version:
        return None
    if not version.startswith(b"WARC/"):
        raise ValueError(f"no WARC record begins with {version[:40]!r}")
    lines = [version]
    while lines[-1] not in (b"\r\n", b""):
        lines.append(stream.readline())
    headers = dict(line.decode().rstrip("\r\n").split(": ", 1) for line in lines[1:-1])
    block = stream.read(int(headers["Content-Length"]))
    return headers, block, b"".join(lines) + block + stream.read(4)


def with_refers_to(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Pages as payloads, and which page a repeated payload was first seen on.

    Among equal payloads of at least ``least_bytes`` bytes, all but the smallest
    page_id refer to it, and only that one keeps its payload.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload")).withColumns({
        "payload_bytes": F.octet_length("payload").cast("long"), "sha1": F.sha1("payload")})
    first = (pages.where(F.col("payload_bytes") >= least_bytes).groupBy("sha1", "payload_bytes")
             .agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies")).where("copies > 1").drop("copies"))
    refers_to = F.when(F.col("first_id") < F.col("page_id"), F.col("first_id"))
    return (pages.join(first, ["sha1", "payload_bytes"], "left").withColumn("refers_to", refers_to)
            .withColumn("payload", F.when(F.col("refers_to").isNull(), F.col("payload")))
            .select("page_id", "url", "payload", "payload_bytes", "sha1", "refers_to"))


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", least_bytes: int = 0) -> DataFrame:
    """Write pages (page_id, url, html) to archives of one gzip stream each.

    A null html is an empty payload.  Returns path and records of every archive.
    Tasks that were repeated leave files that the result doesn't list.
    """
    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = open_store(folder)
        store.create_dir(root, recursive=True)
        archive, path, records, size = None, "", 0, 0
        for frame in frames:
            for page in frame.itertuples(index=False):
                if archive is None:
                    path, records, size = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0, 0
                    raw = store.open_output_stream(open_store(path)[1], compression=None)
                    archive = gzip.GzipFile(fileobj=raw, mode="wb", compresslevel=4, mtime=0)
                refers_to = None if pd.isna(page.refers_to) else int(page.refers_to)
                digest = base64.b32encode(bytes.fromhex(page.sha1)).decode()
                record = warc_record(page.page_id, page.url, page.payload, digest, page.payload_bytes, refers_to, date)
                archive.write(record)
                records, size = records + 1, size + len(record)
                if size >= ARCHIVE_BYTES:
                    archive.close()
                    raw.close()
                    archive = None
                    yield pd.DataFrame({"path": [path], "records": [records]})
        if archive is not None:
            archive.close()
            raw.close()
            yield pd.DataFrame({"path": [path], "records": [records]})

    return stored(with_refers_to(pages, least_bytes).mapInPandas(write, "path string, records long"), "archives")


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite archives (``path``) with a gzip member per record, each with an index.

    Beside every new file, ``.idx`` holds a line per record: offset, length, record
    id and type.  Returns the same as rows of ``INDEX_SCHEMA``.  An archive is read
    once, one record at a time.
    """
    def normalise(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = open_store(folder)
        store.create_dir(root, recursive=True)
        for frame in frames:
            for source in frame["path"]:
                path, offset, rows = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0, []
                target = open_store(path)[1]
                with store.open_input_stream(open_store(source)[1], compression=None) as raw, \
                        gzip.GzipFile(fileobj=raw) as stream, \
                        store.open_output_stream(target, compression=None) as out:
                    while record := read_record(stream):
                        member = gzip.compress(record[2], 4, mtime=0)
                        out.write(member)
                        rows.append((path, offset, len(member), record[0]["WARC-Record-ID"], record[0]["WARC-Type"]))
                        offset += len(member)
                with store.open_output_stream(f"{target}.idx") as out:
                    out.write("".join(f"{o} {n} {key} {kind}\n" for _, o, n, key, kind in rows).encode())
                yield pd.DataFrame(rows, columns=["path", "offset", "length", "record_id", "record_type"])

    spread = archives.repartition(max(1, archives.count()), "path")
    return stored(spread.mapInPandas(normalise, INDEX_SCHEMA), "archive-index")


def read_records(index: DataFrame) -> DataFrame:
    """The records that an index lists, each read alone by its offset.

    Returns page_id, url, record_type, refers_to, payload (null for a revisit),
    payload_bytes and payload_digest.  The latter two are taken from the payload of
    a response, and from the headers of a revisit.
    """
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.int64()), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string())])
    page_of = lambda urn: int(urn.strip("<>").rsplit(":", 1)[1]) if urn else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, file = None, None
        for whole in batches:
            for at in range(0, whole.num_rows, 200):
                rows = []
                for entry in whole.slice(at, 200).to_pylist():
                    if entry["path"] != path:
                        path = entry["path"]
                        store, place = open_store(path)
                        file = store.open_input_file(place)
                    member = gzip.decompress(file.read_at(entry["length"], entry["offset"]))
                    headers, block, _ = read_record(io.BytesIO(member))
                    payload = block.split(b"\r\n\r\n", 1)[1] if headers["WARC-Type"] == "response" else None
                    known = payload is not None
                    rows.append((page_of(headers["WARC-Record-ID"]), headers["WARC-Target-URI"], headers["WARC-Type"],
                                 page_of(headers.get("WARC-Refers-To")), payload,
                                 len(payload) if known else int(headers["X-Payload-Length"]),
                                 payload_digest(payload) if known else headers["WARC-Payload-Digest"].removeprefix("sha1:")))
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return index.select("path", "offset", "length").mapInArrow(
        read, "page_id long, url string, record_type string, refers_to long, payload binary, "
              "payload_bytes long, payload_digest string")
