"""WARC archives of web pages and a two-level index of their captures.

Pages are written as gzip-compressed WARC records, one archive per task; a page whose
payload is archived already becomes a short revisit record. The index lists captures by
reversed host and path, so pages of one site are neighbours, in compressed blocks of lines.
Each index file ends with a sparse directory of its blocks' first entries. To look a capture
up, a task searches the files' first entries, then one file's directory, and then reads just
one block and one record, both by range.

Files are reached through the file system of the folder's URI. A file counts only when the
task that wrote it has finished, so a task that is run again after a failure does no harm.
"""

from __future__ import annotations

import gzip
import re
import uuid
from base64 import b32encode
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha1
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.llm.stored import stored
from tidelake.session import new_work_dir

LINES_PER_BLOCK = 1000
BYTES_PER_READER = 16 << 20   # compressed records that one task reads back
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def url_key(url: str | None) -> str:
    """A URL with its host reversed, as in ``org,example,www)/path?query``; ``-`` for none."""
    if not url:
        return "-"
    url = re.sub(r"[\s\x00-\x1f]", lambda m: quote(m[0]), url)
    try:
        parts = urlsplit(url)
        host, port = (parts.hostname or "").rstrip("."), parts.port
    except ValueError:   # not a URL that has a host: listed as it stands
        return url
    if not host:
        return url
    path = (parts.path or "/") + (f"?{parts.query}" if parts.query else "")
    return ",".join(reversed(host.split("."))) + (f":{port}" if port else "") + ")" + path


def _record(page: dict, date: str) -> bytes:
    payload = (page["html"] or "").encode()
    revisit = page["refers_to"] is not None
    block = b"" if revisit else HTTP_HEAD + payload
    head = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{page['page_id']}>",
        f"WARC-Date: {date}", f"WARC-Target-URI: {quote(page['url'] or '', safe=':/?#[]@!$&()*+,;=%~')}",
        f"WARC-Payload-Digest: sha1:{b32encode(sha1(payload).digest()).decode()}", f"X-Payload-Length: {len(payload)}"]
    if revisit:
        head += [f"WARC-Refers-To: <urn:page:{page['refers_to']}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _write_archive(folder: str, date: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(folder)
        files.create_dir(root)
        name, at = f"{uuid.uuid4().hex}.warc.gz", 0
        with files.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                entries, offsets, lengths = [], [], []
                for page in batch.to_pylist():
                    member = gzip.compress(_record(page, date), 2, mtime=0)
                    out.write(member)
                    entries.append(f"{url_key(page['url'])} {page['page_id']}")
                    offsets.append(at)
                    lengths.append(len(member))
                    at += len(member)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(entries, pa.string()), pa.array([name] * len(entries), pa.string()),
                     pa.array(offsets, pa.int64()), pa.array(lengths, pa.int64())],
                    ["entry", "archive", "offset", "length"])
    return write


def write_archives(pages: DataFrame, folder: str, date: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Archive ``page_id, url, html`` rows; returns where each capture lies: ``entry, archive, offset, length``.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes, the one with the largest id
    is archived in full and the others refer to it. A null html is an empty payload. Repeated rows are
    archived as often as they occur; other columns are ignored.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", "html", F.sha1(payload).alias("digest"), F.octet_length(payload).alias("size"))
    first = pages.where(F.col("size") >= min_revisit_bytes).groupBy("digest").agg(F.max("page_id").alias("original"))
    pages = pages.join(first, "digest", "left")
    revisit = (F.col("size") >= min_revisit_bytes) & (F.col("page_id") != F.col("original"))
    return stored(pages.select("page_id", "url", "html", F.when(revisit, F.col("original")).alias("refers_to"))
                  .mapInArrow(_write_archive(folder, date), "entry string, archive string, offset long, length long"),
                  "captures")


def _write_index(folder: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines: list[tuple[str, str]] = []
        out, directory, at = None, [], 0
        name = f"{uuid.uuid4().hex}.cdx.gz"

        def flush(upto: int) -> None:
            nonlocal at
            block = gzip.compress("\n".join(line for _, line in lines[:upto]).encode(), 6, mtime=0)
            out.write(block)
            directory.append(f"{lines[0][0]}\t{at}\t{len(block)}")
            at += len(block)
            del lines[:upto]

        for batch in batches:
            if batch.num_rows and out is None:
                files, root = FileSystem.from_uri(folder)
                files.create_dir(root)
                out = files.open_output_stream(f"{root}/{name}", compression=None)
            for row in batch.to_pylist():
                if len(lines) >= LINES_PER_BLOCK and row["entry"] != lines[-1][0]:
                    flush(len(lines))
                lines.append((row["entry"], "\t".join(map(str, row.values()))))
        if out is None:
            return
        flush(len(lines))
        tail = gzip.compress("\n".join(directory).encode(), 6, mtime=0)
        out.write(tail + len(tail).to_bytes(8, "big"))
        out.close()
        yield pa.RecordBatch.from_pylist([{"first_entry": directory[0].split("\t")[0], "file": name}])
    return write


def write_index(captures: DataFrame, folder: str) -> list[tuple[str, str]]:
    """Index captures; returns each index file's first entry and name, in order (one per task)."""
    files = (captures.select("entry", "archive", "offset", "length").repartitionByRange("entry")
             .sortWithinPartitions("entry", "archive", "offset")
             .mapInArrow(_write_index(folder), "first_entry string, file string").collect())
    return sorted((row["first_entry"], row["file"]) for row in files)


class CaptureReader:
    """Looks captures up in the index and reads their records, keeping what it used last."""

    def __init__(self, folder: str, index: list[tuple[str, str]]):
        self.files, self.root = FileSystem.from_uri(folder)
        self.index = index
        self.opened = lru_cache(maxsize=64)(lambda name: self.files.open_input_file(f"{self.root}/{name}"))
        self.directory = lru_cache(maxsize=4)(self._directory)
        self.block = lru_cache(maxsize=4)(self._block)

    def _read(self, name: str, offset: int, length: int) -> bytes:
        return self.opened(name).read_at(length, offset)

    def _directory(self, name: str) -> tuple[list[str], list[tuple[int, int]]]:
        end = self.opened(name).size()
        size = int.from_bytes(self._read(name, end - 8, 8), "big")
        rows = [line.split("\t") for line in gzip.decompress(self._read(name, end - 8 - size, size)).decode().split("\n")]
        return [row[0] for row in rows], [(int(row[1]), int(row[2])) for row in rows]

    def _block(self, name: str, offset: int, length: int) -> list[list[str]]:
        return [line.split("\t") for line in gzip.decompress(self._read(name, offset, length)).decode().split("\n")]

    def find(self, entry: str) -> list[tuple[str, int, int]]:
        """Archive, offset and length of each capture with this entry."""
        file = bisect_right(self.index, entry, key=lambda f: f[0]) - 1
        if file < 0:
            return []
        name = self.index[file][1]
        entries, places = self.directory(name)
        lines = self.block(name, *places[max(0, bisect_right(entries, entry) - 1)])
        low, high = (side(lines, entry, key=lambda line: line[0]) for side in (bisect_left, bisect_right))
        return [(archive, int(offset), int(length)) for _, archive, offset, length in lines[low:high]]

    def record(self, archive: str, offset: int, length: int) -> tuple[dict[str, str], bytes]:
        """Headers and payload of one record."""
        head, _, block = gzip.decompress(self._read(archive, offset, length)).partition(b"\r\n\r\n")
        headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        return headers, block[:int(headers["Content-Length"])].partition(b"\r\n\r\n")[2]


def read_captures(entries: DataFrame, folder: str, index: list[tuple[str, str]], tasks: int) -> DataFrame:
    """The archived pages with the given index entries (column ``entry``), one row per record, read in ``tasks`` tasks.

    Returns ``page_id string, payload_bytes long, payload_digest string, record_type string,
    refers_to string, html string``; a revisit has no html of its own. Entries that the index
    lacks give no row.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = CaptureReader(folder, index)
        for batch in batches:
            rows = []
            for entry in batch["entry"].to_pylist():
                for place in reader.find(entry):
                    headers, payload = reader.record(*place)
                    response = headers["WARC-Type"] == "response"
                    ids = [headers[name][len("<urn:page:"):-1] if name in headers else None
                           for name in ("WARC-Record-ID", "WARC-Refers-To")]
                    digest = b32encode(sha1(payload).digest()).decode() if response else headers["WARC-Payload-Digest"][5:]
                    rows.append((ids[0], len(payload) if response else int(headers["X-Payload-Length"]), digest,
                                 headers["WARC-Type"], ids[1], payload.decode() if response else None))
            columns = list(zip(*rows, strict=True)) or [()] * 6
            types = [pa.string(), pa.int64(), *[pa.string()] * 4]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "html"])

    return (entries.select("entry").distinct().repartitionByRange(tasks, "entry").sortWithinPartitions("entry")
            .mapInArrow(read, "page_id string, payload_bytes long, payload_digest string, record_type string, "
                              "refers_to string, html string"))


def archive_and_read_back(pages: DataFrame, date: str = "2025-03-01T00:00:00Z") -> DataFrame:
    """Archive all pages in a new shared folder, index them, and look every capture up again.

    Returns ``page_id, payload_bytes, payload_digest, record_type, refers_to`` per page, as read from
    the archives. An empty table gives an empty result.
    """
    folder = new_work_dir(pages.sparkSession, "archives")
    id_type = pages.schema["page_id"].dataType
    captures = write_archives(pages, folder, date)
    archived = captures.agg(F.sum("length")).first()[0] or 0
    found = read_captures(captures, folder, write_index(captures, folder), 1 + archived // BYTES_PER_READER)
    ids = {name: F.when(F.col(name) != "None", F.col(name)).cast(id_type) for name in ("page_id", "refers_to")}
    return found.select(ids["page_id"].alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                        ids["refers_to"].alias("refers_to"))
