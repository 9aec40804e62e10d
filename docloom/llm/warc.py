"""Write web pages as WARC records in seekable Zstandard bundles, and read them back.

A bundle is a series of independent Zstandard frames with a group of records in each, and ends in
a seek table: a skippable frame that lists the compressed and plain size of every frame. Any reader of
Zstandard can unpack a bundle as a whole; one that knows the seek table unpacks only the frame with the
record it wants. The index of a run maps each record to its bundle, frame and offset within the frame.

Of pages with equal payloads, the one with the largest ``page_id`` is stored as a ``response``, the others as
``revisit`` records that name it. Which page that is comes from an aggregate over digests. Pages
with one digest are dealt out by a salt as well, and the aggregate has a row for each salt that occurs, so a
payload shared by a third of all pages meets in no single task.

Bundles lie in the folder that the caller names, which all executors must share: a local or mounted path,
or a location that pyarrow can write. A file gets its final name when it is complete, and the index lists only
files of successful tasks, so a lost executor's half-written or repeated bundles are never read.

A null html counts as an empty payload, and a null url as an empty one. Line breaks in a url are percent-encoded. Pages that share a ``page_id``
are separate records. An empty table makes no bundle.
"""

from __future__ import annotations

import io
import struct
import uuid
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1

import pyarrow as pa
import pyarrow.fs as pafs
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docloom.sources.tables import materialize

#: Plain bytes of records that share a frame, and of frames that share a bundle.
FRAME_BYTES, BUNDLE_BYTES = 256 * 1024, 64 * 1024 * 1024
#: Parts into which the pages with one payload are dealt at most.
SALTS = 1024
SEEKABLE, SKIPPABLE = 0x8F92EAB1, 0x184D2A5E
DATE = "2026-01-01T00:00:00Z"
INDEX = "page_id long, bundle string, frame int, offset long"
RECORD = "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _record(page_id: int, url: str, html: bytes, digest: str, original: int | None) -> bytes:
    """One WARC record. A revisit keeps the HTTP header, with the full payload's length, and no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(html)}\r\n\r\n".encode()
    block = http if original is not None else http + html
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if original is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {DATE}",
        f"WARC-Target-URI: {url.translate({10: '%0A', 13: '%0D'})}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if original is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{original}>"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class Bundle:
    """Records gathered in frames; ``close`` writes the file and its seek table."""

    def __init__(self, folder: str):
        self.path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        self.data, self.sizes, self.frame, self.plain = io.BytesIO(), [], bytearray(), 0
        self.packer = zstandard.ZstdCompressor(level=3)

    def add(self, record: bytes) -> tuple[int, int]:
        """Frame number and offset within the frame."""
        if self.frame and len(self.frame) + len(record) > FRAME_BYTES:
            self._end_frame()
        at = len(self.sizes), len(self.frame)
        self.frame += record
        self.plain += len(record)
        return at

    def _end_frame(self) -> None:
        packed = self.packer.compress(bytes(self.frame))
        self.sizes.append((len(packed), len(self.frame)))
        self.data.write(packed)
        self.frame = bytearray()

    def close(self) -> None:
        if self.frame:
            self._end_frame()
        table = b"".join(struct.pack("<II", *size) for size in self.sizes) + struct.pack("<IBI", len(self.sizes), 0, SEEKABLE)
        self.data.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        fs, path = pafs.FileSystem.from_uri(self.path)
        with fs.open_output_stream(f"{path}.part") as out:
            out.write(self.data.getbuffer())
        fs.move(f"{path}.part", path)


def frames(file: pa.NativeFile) -> list[tuple[int, int]]:
    """Start and packed size of every frame, from the seek table at the end."""
    file.seek(file.size() - 9)
    number, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != SEEKABLE:
        raise ValueError("no seek table")
    file.seek(file.size() - 9 - 8 * number)
    found, start = [], 0
    for packed, _ in struct.iter_unpack("<II", file.read(8 * number)):
        found.append((start, packed))
        start += packed
    return found


def record(plain: bytes, at: int) -> tuple[dict[str, str], bytes, bytes]:
    """Header fields, HTTP header and payload of the record that starts at ``at`` in an unpacked frame."""
    end = plain.index(b"\r\n\r\n", at)
    fields = dict(line.split(": ", 1) for line in plain[at:end].decode().split("\r\n")[1:])
    http, _, payload = plain[end + 4 : end + 4 + int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, http, payload


def _digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def write(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write every page and return the index: page_id, bundle, frame, offset.

    Payloads below ``least_bytes`` are always stored.
    """
    html = F.coalesce("html", F.lit(""))
    digested = pages.select(F.col("page_id").cast("long").alias("page_id"), F.coalesce("url", F.lit("")).alias("url"), html.alias("html"), F.sha1(html).alias("digest"))
    digested = digested.withColumn("salt", F.pmod(F.xxhash64("page_id", "url"), F.lit(SALTS)))
    parts = digested.groupBy("digest", "salt").agg(F.max("page_id").alias("largest"))
    kept = parts.groupBy("digest").agg(F.max("largest").alias("original"), F.collect_list("salt").alias("salts")).select("digest", "original", F.explode("salts").alias("salt"))
    revisits = (F.octet_length("html") >= least_bytes) & ~F.col("page_id").eqNullSafe(F.col("original"))
    placed = digested.join(kept, ["digest", "salt"]).withColumn("original", F.when(revisits, F.col("original")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle, index = Bundle(folder), []
        for batch in batches:
            for page_id, url, html, original in zip(*(batch[c].to_pylist() for c in ("page_id", "url", "html", "original"))):
                payload = html.encode()
                index.append((page_id, bundle.path, *bundle.add(_record(page_id, url, payload, _digest(payload), original))))
                if bundle.plain >= BUNDLE_BYTES:
                    yield _closed(bundle, index)
                    bundle, index = Bundle(folder), []
        if index:
            yield _closed(bundle, index)

    return materialize(placed.select("page_id", "url", "html", "original").mapInArrow(run, INDEX), "warc-index")


def _closed(bundle: Bundle, index: list[tuple]) -> pa.RecordBatch:
    bundle.close()
    kinds = (pa.int64(), pa.string(), pa.int32(), pa.int64())
    return pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*index), kinds)], ["page_id", "bundle", "frame", "offset"])


def read(index: DataFrame) -> DataFrame:
    """The records that an index lists, and no others; a frame with several of them is unpacked once.

    Returns page_id, url, payload, payload_bytes, payload_digest, record_type and refers_to. Size and digest of a
    response are those of the payload as read. A revisit has no payload, and states those of the page it refers to.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, number, offsets in zip(*(batch[c].to_pylist() for c in ("bundle", "frame", "offsets"))):
                fs, local = pafs.FileSystem.from_uri(path)
                with fs.open_input_file(local) as file:
                    start, packed = frames(file)[number]
                    file.seek(start)
                    plain = zstandard.ZstdDecompressor().decompress(file.read(packed))
                rows = []
                for at in offsets:
                    fields, http, payload = record(plain, at)
                    referred = fields.get("WARC-Refers-To")
                    if fields["WARC-Type"] == "response":
                        found = payload, len(payload), _digest(payload)
                    else:
                        found = None, int(http.rpartition(b"Content-Length: ")[2]), fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    rows.append((_page(fields["WARC-Record-ID"]), fields["WARC-Target-URI"], *found, fields["WARC-Type"], _page(referred) if referred else None))
                kinds = (pa.int64(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.string(), pa.int64())
                names = ["page_id", "url", "payload", "payload_bytes", "payload_digest", "record_type", "refers_to"]
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return index.groupBy("bundle", "frame").agg(F.collect_list("offset").alias("offsets")).mapInArrow(run, RECORD)


def _page(record_id: str) -> int | None:
    number = record_id.removeprefix("<urn:page:").removesuffix(">")
    return None if number == "None" else int(number)
