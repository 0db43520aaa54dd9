"""Web archives: WARC 1.1 files of one gzip member per record, written and read as Spark tasks.

The reader goes through an archive once. It inflates one member at a time from a stream of
compressed chunks, cuts the record by its content length and checks the payload's digest, so
memory follows the largest record and not the archive.

Files are opened through ``pyarrow.fs``, so archives may lie in any shared store it knows.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatwise.session import stored

CHUNK = 1 << 20
ARCHIVE_BYTES = 1 << 28
GZIP = 16 + zlib.MAX_WBITS
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "id string, url string, payload binary, payload_bytes bigint, payload_digest string, refers_to string"


def _base32(hex_digest: str) -> str:
    return base64.b32encode(bytes.fromhex(hex_digest)).decode()


def _record_id(page: str | None) -> str:
    return f"<urn:page:{quote(page or '', safe='')}>"


def pack_record(row: dict, date: str) -> bytes:
    """One gzip member holding a response, or a revisit if the row has ``refers_to``."""
    payload = row["payload"] or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n".encode()
    revisit = row["refers_to"] is not None
    block = http if revisit else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {_record_id(row['id'])}", f"WARC-Date: {date}"]
    if row["url"] is not None:
        head.append("WARC-Target-URI: " + quote(row["url"], safe="%/:?#[]@!$&'()*+,;=~"))
    if revisit:
        head += [f"WARC-Refers-To: {_record_id(row['refers_to'])}", f"WARC-Profile: {SAME_PAYLOAD}"]
    head += [
        f"WARC-Payload-Digest: sha1:{_base32(row['payload_digest'])}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    member = zlib.compressobj(wbits=GZIP)
    return member.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + member.flush()


def _members(stream: BinaryIO) -> Iterator[bytes]:
    """The inflated gzip members of a stream, one at a time."""
    rest = stream.read(CHUNK)
    while rest:
        inflate, parts = zlib.decompressobj(wbits=GZIP), []
        while not inflate.eof:
            if not rest and not (rest := stream.read(CHUNK)):
                raise ValueError("the archive ends inside a record")
            parts.append(inflate.decompress(rest))
            rest = inflate.unused_data
        yield b"".join(parts)
        rest = rest or stream.read(CHUNK)


def _headers(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8").split("\r\n")[1:]
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def read_records(stream: BinaryIO) -> Iterator[dict]:
    """The page records of an archive. A cut record, or a payload that doesn't match its digest,
    raises a ValueError."""
    for member in _members(stream):
        head, _, rest = member.partition(b"\r\n\r\n")
        fields = _headers(head)
        length = int(fields["content-length"])
        if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
            raise ValueError(f"{fields.get('warc-record-id')}: the record isn't {length} bytes long")
        if fields["warc-type"] not in ("response", "revisit"):
            continue
        http, _, payload = rest[:length].partition(b"\r\n\r\n")
        digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex()
        revisit = fields["warc-type"] == "revisit"
        if not revisit and hashlib.sha1(payload).hexdigest() != digest:
            raise ValueError(f"{fields.get('warc-record-id')}: the payload doesn't match its digest")
        yield {
            "id": _page(fields["warc-record-id"]),
            "url": fields.get("warc-target-uri"),
            "payload": None if revisit else payload,
            "payload_bytes": int(_headers(http)["content-length"]) if revisit else len(payload),
            "payload_digest": digest,
            "refers_to": _page(fields["warc-refers-to"]) if revisit else None,
        }


def _page(record_id: str) -> str | None:
    return unquote(record_id.removeprefix("<urn:page:").removesuffix(">")) or None


def with_revisits(pages: DataFrame, least_bytes: int) -> DataFrame:
    """Adds ``refers_to``: of pages with equal payloads of ``least_bytes`` or more, all but that
    with the largest id refer to it. Repeated ids of that page are responses too."""
    repeated = pages.where(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest", "payload_bytes")
    repeated = repeated.agg(F.max("page").alias("latest"), F.count("*").alias("pages")).where("pages > 1").drop("pages")
    joined = pages.join(repeated, ["payload_digest", "payload_bytes"], "left")
    return joined.withColumn("refers_to", F.when(~F.col("page").eqNullSafe(F.col("latest")), F.col("latest"))).drop("latest")


def write_archives(
    pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url", html_column: str = "html", least_bytes: int = 1000
) -> DataFrame:
    """Writes a record per page into archives under ``folder``, a shared folder, and returns
    their list (``path``, ``records``).

    Equal payloads of at least ``least_bytes`` are stored once, in the record of the largest
    id; the others revisit it. A null page is stored as an empty one, small payloads always in
    full. A task that runs again writes new files; only files in the returned list count.
    """
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce(F.col(html_column), F.lit(""))
    rows = pages.select(
        F.col(id_column).alias("page"), F.col(url_column).alias("url"), F.encode(html, "UTF-8").alias("payload"),
        F.octet_length(html).cast("bigint").alias("payload_bytes"), F.sha1(html).alias("payload_digest"),
    )
    rows = with_revisits(rows, least_bytes)
    stored_payload = F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload")
    rows = rows.select(F.col("page").cast("string").alias("id"), "url", stored_payload, "payload_bytes", "payload_digest", F.col("refers_to").cast("string"))

    def write(batches):
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        done, file, name = [], None, None
        for batch in batches:
            for row in batch.to_pylist():
                if file is None:
                    name = f"pages-{uuid.uuid4().hex}.warc.gz"
                    file, records = store.open_output_stream(f"{root}/{name}", compression=None), 0
                file.write(pack_record(row, date))
                records += 1
                if file.tell() >= ARCHIVE_BYTES:
                    file.close()
                    done.append((name, records))
                    file = None
        if file is not None:
            file.close()
            done.append((name, records))
        yield pa.RecordBatch.from_pydict(
            {"path": pa.array([f"{folder.rstrip('/')}/{n}" for n, _ in done], pa.string()), "records": pa.array([r for _, r in done], pa.int64())}
        )

    return stored(rows.mapInArrow(write, "path string, records bigint"), "archives")


def read_archives(archives: DataFrame, payload: bool = True) -> DataFrame:
    """One row per page record of the archives in ``path``: ``id``, ``url``, ``payload`` (null for
    revisits, or without ``payload``), ``payload_bytes`` and ``payload_digest`` (of the full
    payload, hexadecimal SHA-1), ``refers_to`` (the id a revisit refers to). Broken archives
    raise an error."""

    def read(batches):
        schema = pa.schema([("id", pa.string()), ("url", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.string())])
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, name = fs.FileSystem.from_uri(path)
                rows, held = [], 0
                with store.open_input_stream(name, compression=None) as stream:
                    for row in read_records(stream):
                        rows.append(row if payload else row | {"payload": None})
                        held += len(rows[-1]["payload"] or b"") + 300
                        if held >= CHUNK * 8:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    tasks = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # named, or Spark puts short lists into one
    return archives.select("path").repartition(tasks, "path").mapInArrow(read, RECORDS)
