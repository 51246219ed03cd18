"""Web pages as WARC records in seekable Zstandard bundles.

Records are grouped into frames that decompress on their own.  A bundle ends with a
seek table (a skippable frame, so plain Zstandard tools read bundles too), and an
index maps each record to its bundle, frame and place in the frame.  Tasks write and
read bundles through ``pyarrow.fs``.  A bundle's name is new for each attempt at a
task, and only finished attempts reach the index, so retries leave nothing half-done.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from itertools import accumulate
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursepulse.llm.tables import stored
from coursepulse.session import new_run_dir

FRAME_BYTES = 1 << 20  # records are added to a frame until it holds this much
BUNDLE_BYTES = 1 << 30  # compressed; a task starts another bundle beyond it
MIN_SHARED_BYTES = 1000  # equal payloads shorter than this are stored again

SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1  # magic numbers of the seekable format
INDEX = "record_id string, bundle string, frame_offset long, frame_bytes long, offset long, length long"
RECORD = "record_id string, url string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary"


def _open(path: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


def warc_record(record_id: str, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One record: a response with its payload, or a revisit that only names the response holding it."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <urn:record:{record_id}>", f"WARC-Date: {date}"]
    if url is not None:
        target = quote(url, safe=";/?:@&=+$,#%[]!*()~'")
        lines.append(f"WARC-Target-URI: {target}")
        if target != url:  # characters that no URI may hold
            lines.append(f"X-Original-URL: {quote(url, safe='')}")
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    http += b"Content-Length: %d\r\n\r\n" % len(payload)
    if refers_to:
        lines += [f"WARC-Refers-To: <urn:record:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    block = http if refers_to else http + payload
    lines += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode("utf-8", "surrogatepass") + b"\r\n\r\n" + block + b"\r\n\r\n"


def _headers(data: bytes, at: int) -> tuple[dict[str, str], int]:
    end = data.index(b"\r\n\r\n", at)
    lines = data[at:end].decode("utf-8", "surrogatepass").split("\r\n")[1:]
    return {k.lower(): v for k, v in (line.split(": ", 1) for line in lines)}, end + 4


def parse_record(data: bytes, at: int = 0) -> tuple[dict, int]:
    """The record that starts at ``at`` in a decompressed frame, and where the next one starts."""
    from urllib.parse import unquote

    head, begin = _headers(data, at)
    end = begin + int(head["content-length"])
    http, body = _headers(data, begin)
    name = lambda key: head[key][len("<urn:record:") : -1] if key in head else None
    kind = head["warc-type"]
    payload = data[body:end] if kind == "response" else None
    digest = hashlib.sha1(payload).digest() if payload is not None else base64.b32decode(head["warc-payload-digest"][5:])
    size = len(payload) if payload is not None else int(http["content-length"])
    url = unquote(head["x-original-url"]) if "x-original-url" in head else head.get("warc-target-uri")
    record = {"record_id": name("warc-record-id"), "url": url, "record_type": kind, "refers_to": name("warc-refers-to")}
    return record | {"payload_bytes": size, "payload_digest": digest.hex(), "payload": payload}, end + 4


class _Bundle:
    """A bundle being written: full frames go out, the last one waits for more records."""

    def __init__(self, root: str, level: int):
        import zstandard

        self.path = f"{root}/{uuid.uuid4().hex}.warc.zst"
        filesystem, path = _open(self.path)
        filesystem.create_dir(path.rsplit("/", 1)[0], recursive=True)
        self.stream = filesystem.open_output_stream(path, compression=None)  # frames are compressed here
        self.compress = zstandard.ZstdCompressor(level=level).compress
        self.frames: list[tuple[int, int]] = []
        self.size, self.waiting, self.held = 0, [], 0

    def add(self, record_id: str, record: bytes) -> None:
        self.waiting.append((record_id, record))
        self.held += len(record)

    def flush(self) -> list[tuple]:
        """Write the waiting records as one frame and return their index rows."""
        if not self.waiting:
            return []
        frame = self.compress(b"".join(r for _, r in self.waiting))
        self.stream.write(frame)
        rows, at = [], 0
        for record_id, record in self.waiting:
            rows.append((record_id, self.path, self.size, len(frame), at, len(record)))
            at += len(record)
        self.frames.append((len(frame), at))
        self.size += len(frame)
        self.waiting, self.held = [], 0
        return rows

    def close(self) -> None:
        table = b"".join(struct.pack("<II", *f) for f in self.frames) + struct.pack("<IBI", len(self.frames), 0, SEEKABLE)
        self.stream.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.stream.close()


def write_bundles(records: DataFrame, root: str | None = None, date: str = "1970-01-01T00:00:00Z", level: int = 3) -> DataFrame:
    """Write ``records`` (``record_id, url, payload, refers_to``) into bundles under ``root``; returns their index.

    ``payload`` is a string stored as UTF-8, NULL an empty one; a record with
    ``refers_to`` becomes a revisit without payload.  An empty table writes no bundle.
    """
    root = root or new_run_dir(records.sparkSession, "warc")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bundle, columns = None, [c.split()[0] for c in INDEX.split(", ")]
        for batch in batches:
            rows = []
            for record_id, url, payload, refers_to in zip(batch["record_id"], batch["url"], batch["payload"], batch["refers_to"]):
                bundle = bundle or _Bundle(root, level)
                bundle.add(record_id, warc_record(record_id, url, (payload or "").encode("utf-8", "surrogatepass"), refers_to, date))
                if bundle.held >= FRAME_BYTES:
                    rows += bundle.flush()
                    if bundle.size >= BUNDLE_BYTES:
                        bundle.close()
                        bundle = None
            yield pd.DataFrame(rows, columns=columns)
        if bundle:
            rows = bundle.flush()
            bundle.close()
            yield pd.DataFrame(rows, columns=columns)

    named = records.select(F.coalesce(F.col("record_id").cast("string"), F.lit("")).alias("record_id"), "url", "payload", F.col("refers_to").cast("string"))
    return stored(named.mapInPandas(write, INDEX), "warc-index")


def seek_table(stream) -> list[tuple[int, int]]:
    """(offset, size) of each frame of an open bundle, from its last bytes."""
    size = stream.size()
    stream.seek(size - 9)
    frames, _, magic = struct.unpack("<IBI", stream.read(9))
    if magic != SEEKABLE:
        raise ValueError("not a seekable bundle")
    stream.seek(size - 9 - 8 * frames)
    sizes = [s for s, _ in struct.iter_unpack("<II", stream.read(8 * frames))]
    return list(zip([0, *accumulate(sizes)], sizes))


def read_bundles(bundles: DataFrame) -> DataFrame:
    """All records of the bundles named in column ``bundle``, read frame by frame; columns as in ``RECORD``."""

    def frames(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["bundle"]:
                filesystem, name = _open(path)
                with filesystem.open_input_file(name) as stream:
                    yield pd.DataFrame([(path, *f) for f in seek_table(stream)], columns=["bundle", "frame_offset", "frame_bytes"])

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import zstandard

        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for path, own in batch.groupby("bundle"):
                filesystem, name = _open(path)
                with filesystem.open_input_file(name) as stream:
                    for offset, size in zip(own["frame_offset"], own["frame_bytes"]):
                        stream.seek(offset)
                        data, at, rows = unpack(stream.read(size)), 0, []
                        while at < len(data):
                            row, at = parse_record(data, at)
                            rows.append(row)
                        yield pd.DataFrame(rows)

    listed = bundles.select("bundle").distinct().mapInPandas(frames, "bundle string, frame_offset long, frame_bytes long")
    tasks = int(bundles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return listed.repartition(tasks, "bundle", "frame_offset").mapInPandas(records, RECORD)


def read_record(entry) -> dict:
    """One record by its row of the index: a seek, one frame, and a slice of it."""
    import zstandard

    filesystem, name = _open(entry["bundle"])
    with filesystem.open_input_file(name) as stream:
        stream.seek(entry["frame_offset"])
        data = zstandard.ZstdDecompressor().decompress(stream.read(entry["frame_bytes"]))
    return parse_record(data[entry["offset"] : entry["offset"] + entry["length"]])[0]


def with_references(pages: DataFrame, least: int = MIN_SHARED_BYTES) -> DataFrame:
    """``pages`` (``page_id, url, html``) as records; of equal payloads, all but the largest page_id refer to it.

    Payloads under ``least`` bytes never refer.  Rows without page_id refer to an
    equal payload with one, if any; rows that repeat the largest page_id all hold the payload.
    """
    shared = F.when(F.octet_length("html") >= least, F.sha1("html"))
    keyed = pages.select(F.col("page_id").alias("record_id"), "url", F.col("html").alias("payload"), shared.alias("_digest"))
    groups = keyed.where("_digest IS NOT NULL").groupBy("_digest").agg(F.max("record_id").alias("_holder"), F.count("*").alias("n"))
    groups = stored(groups.where("n > 1").drop("n"), "warc-equal-payloads")
    refers_to = F.when(F.col("record_id").eqNullSafe(F.col("_holder")), None).otherwise(F.col("_holder"))
    unshared = F.concat(F.lit("-"), F.xxhash64("record_id", "url"))  # equals no digest; NULL keys would all meet in one task
    return keyed.withColumn("_digest", F.coalesce("_digest", unshared)).join(groups, "_digest", "left").select("record_id", "url", "payload", refers_to.alias("refers_to"))
