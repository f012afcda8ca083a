"""WARC archives of web pages: one gzip stream a file turned into one gzip member a record, with an index of offsets.

Many archives come compressed as a whole, so no record can be read without inflating all before it. The normaliser
inflates such a stream once, a piece at a time, and writes each record as a gzip member of its own; a sidecar file
lists where each member lies. Readers then fetch single records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelake.session import fresh_dir, written
from scorelake.sources.export import AtomicFile, open_folder

_END = b"\r\n\r\n"


def record(page_id: int | None, url: str | None, payload: bytes, response: int | None, digest: str) -> bytes:
    """A WARC record: a response with the payload, or, where ``response`` names another page, a revisit of that one.

    A page without an id gets a random record id.
    """
    name = f"urn:uuid:{uuid.uuid4()}" if page_id is None else f"urn:page:{page_id}"
    fields = {
        "WARC-Type": "response" if response is None else "revisit", "WARC-Record-ID": f"<{name}>",
        "WARC-Target-URI": (url or name).replace("\r", "%0D").replace("\n", "%0A"),
        "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Payload-Digest": f"sha1:{digest}", "WARC-Payload-Length": len(payload),
    }
    if response is not None:
        fields |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", "WARC-Refers-To": f"<urn:page:{response}>"}
        payload = b""
    fields |= {"Content-Type": "text/html", "Content-Length": len(payload)}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode() + b"\r\n" + payload + _END


def parse(data: bytes) -> tuple[dict[str, str], bytes]:
    """Fields and content of one record."""
    head, _, rest = data.partition(_END)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest[:int(fields["Content-Length"])]


def records(read: Callable[[int], bytes], piece: int = 1 << 20) -> Iterator[bytes]:
    """Whole records of a gzip stream, inflated piece by piece; the stream may have one member or many."""
    inflate, buffer, data = zlib.decompressobj(31), bytearray(), read(piece)
    while data or buffer:
        while data:
            buffer += inflate.decompress(data, piece)
            data = inflate.unconsumed_tail or inflate.unused_data
            if inflate.eof:
                inflate = zlib.decompressobj(31)
            if len(buffer) >= piece:
                break
        at = 0
        while (end := buffer.find(_END, at)) >= 0:
            size = int(bytes(buffer[at:end]).rpartition(b"Content-Length: ")[2].split(b"\r\n")[0])
            stop = end + len(_END) + size + len(_END)
            if stop > len(buffer):
                break
            yield bytes(buffer[at:stop])
            at = stop
        del buffer[:at]
        if not data:
            data = read(piece)
            if not data and not at and buffer:
                raise ValueError("the archive ends inside a record")


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url: str = "url", html: str = "html", least: int = 0) -> DataFrame:
    """Write the pages to archives, each one gzip stream; returns their names (``archive``).

    Of pages with equal payloads of at least ``least`` bytes, the one with the largest id holds the payload and the others
    refer to it. A null payload is an empty one.
    """
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    listed = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url).alias("url"), payload.alias("payload"), F.sha1(payload).alias("sha"))
    marks = listed.select("id", "sha", F.length("payload").alias("size")).where(F.col("size") >= least)
    marks = written(marks, "payload-digests")
    newest = marks.groupBy("sha", "size").agg(F.max("id").alias("response"))
    refer = marks.join(newest, ["sha", "size"]).where("id != response").select("id", "sha", "response").distinct()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = open_folder(folder)
        name, deflate, out = f"{uuid.uuid4().hex}.warc.gz", zlib.compressobj(6, zlib.DEFLATED, 31), None
        for batch in batches:
            for i in range(batch.num_rows):
                page, address, data, response = (batch.column(c)[i].as_py() for c in range(4))
                out = out or AtomicFile(filesystem, f"{base}/{name}")
                out.write(deflate.compress(record(page, address, data, response, base64.b32encode(hashlib.sha1(data).digest()).decode())))
        if out:
            out.write(deflate.flush())
            out.close()
            yield pa.record_batch({"archive": pa.array([name])})

    return written(listed.join(refer, ["id", "sha"], "left").select("id", "url", "payload", "response").mapInArrow(run, "archive string"), "archives")


def normalise(archives: DataFrame, source: str, target: str) -> DataFrame:
    """Rewrite archives of the folder ``source`` in ``target`` with one gzip member a record and a sidecar index each.

    The sidecar ``<archive>.index`` has a JSON line for each record: its id, the offset of its member and the length.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (reading, old), (writing, new) = open_folder(source), open_folder(target)
        for batch in batches:
            for name in batch.column("archive").to_pylist():
                with reading.open_input_stream(f"{old}/{name}", compression=None) as stream, AtomicFile(writing, f"{new}/{name}") as out, \
                        AtomicFile(writing, f"{new}/{name}.index") as index:
                    offset = 0
                    for data in records(stream.read):
                        member = gzip.compress(data, 6, mtime=0)
                        out.write(member)
                        index.write(json.dumps({"id": parse(data)[0]["WARC-Record-ID"], "offset": offset, "length": len(member)}).encode() + b"\n")
                        offset += len(member)
            yield batch

    return written(_one_a_task(archives).mapInArrow(run, "archive string"), "archives")


def _one_a_task(archives: DataFrame) -> DataFrame:
    return archives.repartition(max(1, archives.count()))


def read_records(archives: DataFrame, folder: str) -> DataFrame:
    """Every record of normalised archives, each fetched by its place in the index.

    Columns: page_id (null for a page without one), payload_bytes and payload_digest (of the full payload, also for revisits), record_type,
    refers_to (page), url, archive, offset. A payload that differs from its digest raises an error.
    """
    number = lambda urn: int(urn[len("<urn:page:"):-1]) if urn.startswith("<urn:page:") else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = open_folder(folder)
        for batch in batches:
            for name in batch.column("archive").to_pylist():
                rows = []
                with filesystem.open_input_stream(f"{base}/{name}.index") as index, filesystem.open_input_file(f"{base}/{name}") as file:
                    for line in index.read().splitlines():
                        entry = json.loads(line)
                        file.seek(entry["offset"])
                        fields, payload = parse(gzip.decompress(file.read(entry["length"])))
                        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                        refers = fields.get("WARC-Refers-To")
                        if not refers and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                            raise ValueError(f"{name}: the record at {entry['offset']} is damaged")
                        rows.append((number(fields["WARC-Record-ID"]), int(fields["WARC-Payload-Length"]), digest, fields["WARC-Type"],
                                     number(refers) if refers else None, fields["WARC-Target-URI"], name, entry["offset"]))
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "archive", "offset"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64()]
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, archive string, offset long"
    return _one_a_task(archives).mapInArrow(run, schema)


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write pages to archives, normalise these and read every record back. An empty table gives no records."""
    whole, split = fresh_dir(pages.sparkSession, "warc"), fresh_dir(pages.sparkSession, "warc-records")
    return read_records(normalise(write_archives(pages, whole), whole, split), split)
