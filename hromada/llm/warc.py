"""Write and read WARC archives compressed with Zstandard.

An archive may begin with a skippable frame that holds a dictionary; then each
record is a frame of its own. Pages with the same payload are stored once: the
others refer to the record that has it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hromada.llm.common import small_batches, text_ids
from hromada.operators.dims import bounded_broadcast
from hromada.session import new_work_dir, stored

DICTIONARY_FRAME = 0x184D2A5D
SKIPPABLE_FRAMES = range(0x184D2A50, 0x184D2A60)
DICTIONARY_START = 0xEC30A437
# The dictionary of an archive is trained on its first pages.
DICTIONARY_PAGES = 200
DICTIONARY_BYTES = 32_768
READ_BYTES = 1 << 20
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC headers have it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page_id) -> str:
    return f"<urn:page:{page_id}>"


def make_record(page_id, url: str | None, payload: bytes, refers_to, date: str) -> bytes:
    """A response record, or a revisit record if ``refers_to`` names a page."""
    kind = "response" if refers_to is None else "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    uri = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "about:blank")
    headers = [("WARC-Type", kind), ("WARC-Record-ID", _record_id(page_id)), ("WARC-Date", date), ("WARC-Target-URI", uri),
               ("Content-Type", "application/http;msgtype=response"), ("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}")]
    if refers_to is not None:
        headers += [("WARC-Profile", SAME_PAYLOAD), ("WARC-Refers-To", _record_id(refers_to))]
    head = "".join(f"{k}: {v}\r\n" for k, v in [*headers, ("Content-Length", len(block))])
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


@dataclass
class Record:
    """A record as read; ``problem`` says what is wrong with it, if anything."""

    headers: dict[str, str]
    payload: bytes
    problem: str | None = None
    # Of the whole payload, also where the record only refers to it.
    payload_bytes: int = 0


def parse_record(data: bytes) -> Record:
    """Split a record into headers and payload, and check version, length and digest."""
    head, blank, rest = data.partition(b"\r\n\r\n")
    lines = head.decode("utf-8", "replace").split("\r\n")
    headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
    if not blank or not lines[0].startswith("WARC/1."):
        return Record({}, b"", "no WARC header")
    if headers.get("content-length") != str(len(rest) - 4) or not rest.endswith(b"\r\n\r\n"):
        return Record(headers, b"", "wrong length")
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    told = re.search(rb"(?im)^content-length:\s*(\d+)", http)
    size = int(told[1]) if told and headers.get("warc-type") == "revisit" else len(payload)
    digest = headers.get("warc-payload-digest", "")
    if headers.get("warc-type") == "response" and digest.startswith("sha1:") and digest[5:] != payload_digest(payload):
        return Record(headers, payload, "wrong digest", size)
    return Record(headers, payload, None, size)


class ArchiveWriter:
    """Writes records to an open binary stream, after a dictionary trained on ``samples``."""

    def __init__(self, stream, samples: list[bytes]):
        import zstandard

        self._stream, trained = stream, None
        try:
            trained = zstandard.train_dictionary(DICTIONARY_BYTES, samples)
        except zstandard.ZstdError:
            pass  # too few or too small pages; the archive goes without a dictionary
        if trained:
            data = trained.as_bytes()
            stream.write(struct.pack("<II", DICTIONARY_FRAME, len(data)) + data)
        self._compressor = zstandard.ZstdCompressor(dict_data=trained)

    def write(self, record: bytes) -> None:
        self._stream.write(self._compressor.compress(record))


def read_records(stream) -> Iterator[Record]:
    """The records of an archive, read piece by piece. A broken frame gives a record
    with a problem and ends the archive, as what follows cannot be told apart."""
    import zstandard

    decompressor, held = zstandard.ZstdDecompressor(), b""
    first = True
    while held or (held := stream.read(READ_BYTES)):
        while len(held) < 8 and (more := stream.read(READ_BYTES)):
            held += more
        magic, size = struct.unpack("<II", held[:8].ljust(8, b"\0"))
        if magic in SKIPPABLE_FRAMES:
            while len(held) < 8 + size and (more := stream.read(READ_BYTES)):
                held += more
            data, held = held[8:8 + size], held[8 + size:]
            if len(data) < size:
                yield Record({}, b"", "broken frame")
                return
            if first and magic == DICTIONARY_FRAME:
                if struct.unpack("<I", data[:4].ljust(4, b"\0"))[0] != DICTIONARY_START:
                    data = decompressor.decompressobj().decompress(data)  # it may be compressed itself
                decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data))
            first = False
            continue
        first, frame, parts = False, decompressor.decompressobj(), []
        try:
            parts.append(frame.decompress(held))
            while not frame.eof and (more := stream.read(READ_BYTES)):
                parts.append(frame.decompress(more))
        except zstandard.ZstdError:
            yield Record({}, b"", "broken frame")
            return
        if not frame.eof:
            yield Record({}, b"", "broken frame")
            return
        held = frame.unused_data
        yield parse_record(b"".join(parts))


def _repeats(pages: DataFrame, least_bytes: int) -> DataFrame:
    """``page_id``, ``digest`` and ``refers_to`` of the pages whose payload another page already
    has. Pages without an id keep their payload."""
    html = F.coalesce("html", F.lit(""))
    keyed = pages.select("page_id", F.sha1(html).alias("digest"), F.octet_length(html).alias("size")).where(
        F.col("size") >= least_bytes)
    shared = keyed.groupBy("digest", "size").agg(
        F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return keyed.join(shared, ["digest", "size"]).where("page_id != refers_to").select("page_id", "digest", "refers_to").distinct()


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, date: datetime | None = None) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as archives into ``folder``.

    One archive per partition. A NULL html is an empty payload. Of pages with equal
    payloads of at least ``least_bytes`` bytes the smallest id keeps it and the others
    refer to it. Returns the list of archives: ``path``, ``records``. Files that are not on
    the list come from tasks that were run again; readers go by the list.
    """
    small_batches(pages.sparkSession)
    when = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        system, base = fs.FileSystem.from_uri(folder)
        system.create_dir(base)
        name, records, archive = f"{uuid.uuid4().hex}.warc.zst", 0, None
        with system.open_output_stream(f"{base}/{name}", compression=None) as stream:
            for frame in frames:
                payloads = [(h or "").encode() for h in frame["html"]]
                archive = archive or ArchiveWriter(stream, payloads[:DICTIONARY_PAGES])
                for page, url, payload, refers_to in zip(frame["page_id"], frame["url"], payloads, frame["refers_to"]):
                    archive.write(make_record(page, url, payload, refers_to, when))
                records += len(frame)
        yield pd.DataFrame({"path": [f"{folder}/{name}"], "records": [records]})

    keyed = pages.select("page_id", "url", "html", F.sha1(F.coalesce("html", F.lit(""))).alias("digest"))
    # By payload too: pages that share an id may differ.
    rows = keyed.join(bounded_broadcast(stored(_repeats(pages, least_bytes), "repeated-pages")), ["page_id", "digest"], "left")
    rows = text_ids(text_ids(rows.drop("digest"), "page_id"), "refers_to")
    return stored(rows.mapInPandas(write, "path string, records long"), "archive-list")


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of the archives in ``path``: ``page_id``, ``payload_bytes``,
    ``payload_digest``, ``record_type``, ``refers_to``, ``path`` and ``problem`` (NULL if sound).

    Size and digest are those of the whole payload, also where a record only refers to it.
    """

    def number(urn: str | None) -> int | None:
        found = re.fullmatch(r"<urn:page:(-?\d+)>", urn or "")
        return int(found[1]) if found else None

    def describe(record: Record, path: str) -> tuple:
        h = record.headers
        return (number(h.get("warc-record-id")), record.payload_bytes, h.get("warc-payload-digest", "").removeprefix("sha1:"),
                h.get("warc-type"), number(h.get("warc-refers-to")), path, record.problem)

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        for frame in frames:
            for path in frame["path"]:
                system, name = fs.FileSystem.from_uri(path)
                with system.open_input_stream(name, compression=None) as stream:
                    rows = []
                    for record in read_records(stream):
                        rows.append(describe(record, path))
                        if len(rows) == 5000:
                            yield frame_of(rows)
                            rows = []
                    yield frame_of(rows)

    def frame_of(rows: list[tuple]) -> pd.DataFrame:
        found = pd.DataFrame(rows, columns=names, dtype=object)
        return found.astype({"page_id": "Int64", "refers_to": "Int64"})

    schema = ("page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, "
              "path string, problem string")
    names = [c.split()[0] for c in schema.split(", ")]
    files = max(1, archives.count())
    return archives.select("path").repartition(files, "path").mapInPandas(read, schema)


def archive_pages(spark, folder: str) -> DataFrame:
    """Archive all pages of a table folder and read the archives back."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return read_archives(write_archives(pages, new_work_dir(spark, "archives")))
