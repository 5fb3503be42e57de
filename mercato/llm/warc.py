"""Web archives: writing pages as WARC records, and giving every record a gzip member of its own.

An archive that was compressed as one stream can only be read from its start. The normaliser
inflates such a file once, compresses each record separately and writes an index of offsets beside
it, so that single records can be fetched.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.storage import Workspace, filesystem, read_table, write_file
from mercato.session import fresh_subdir, ship_code, warehouse_dir

#: Payloads shorter than this are stored every time; a revisit record would not be smaller.
LEAST_SHARED_BYTES = 100
#: Bytes of records after which a new archive is begun.
ARCHIVE_BYTES = 64 << 20
_READ_BYTES = 1 << 20
_GZIP = 31  # zlib's window setting for the gzip format


def _record(page: dict, date: str) -> bytes:
    payload = (page["html"] or "").encode("utf-8", "surrogatepass")
    revisit = page["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<urn:page:{page['page_id']}>",
              "WARC-Date": date, "WARC-Target-URI": quote(page["url"] or "about:blank", safe="%/:?#[]@!$&'()*+,;=~"),
              "WARC-Payload-Digest": f"sha256:{page['digest']}", "Content-Type": "application/http; msgtype=response"}
    if revisit:
        fields |= {"WARC-Refers-To": f"<urn:page:{page['refers_to']}>",
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    head = "".join(f"{name}: {value}\r\n" for name, value in {**fields, "Content-Length": len(block)}.items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record per row of ``pages`` (page_id, url, html) to WARC files compressed as one stream each.

    Of pages with equal payloads of at least ``LEAST_SHARED_BYTES``, the one with the smallest
    page_id is stored and the others refer to it. A null html is an empty payload. Returns a row
    with the ``path`` of every file written.
    """
    ship_code(pages.sparkSession)
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", "html", F.sha2(html, 256).alias("digest"))
    shared = pages.where(F.octet_length(html) >= LEAST_SHARED_BYTES).select("page_id", "digest")
    first = shared.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = shared.join(first, "digest").where("page_id > refers_to").select("page_id", "refers_to").distinct()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, files, stream, parts, size = TaskContext.get(), [], None, [], 0

        def close() -> None:
            path = f"{folder}/part-{task.partitionId():06d}-{task.taskAttemptId()}-{len(files)}.warc.gz"
            write_file(path, b"".join([*parts, stream.flush()]))
            files.append(path)

        for batch in batches:
            for at in range(0, len(batch), 256):
                for page in batch.slice(at, 256).to_pylist():
                    if stream is None:
                        stream, parts, size = zlib.compressobj(4, zlib.DEFLATED, _GZIP), [], 0
                    record = _record(page, date)
                    parts.append(stream.compress(record))
                    size += len(record)
                    if size >= ARCHIVE_BYTES:
                        close()
                        stream = None
        if stream is not None:
            close()
        yield pa.RecordBatch.from_arrays([pa.array(files, pa.string())], ["path"])

    return Workspace(pages.sparkSession, "warc-files").save(pages.join(revisits, "page_id", "left").mapInArrow(write, "path string"))


def _inflated(source) -> Iterator[bytes]:
    """The content of a gzip file of one or more members, a piece at a time."""
    inflate = zlib.decompressobj(_GZIP)
    while data := source.read(_READ_BYTES):
        while data:
            yield inflate.decompress(data)
            data = inflate.unused_data
            if inflate.eof:
                inflate = zlib.decompressobj(_GZIP)
    if (rest := inflate.flush()):
        yield rest


def split_records(pieces: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and whole bytes of every record in a stream of WARC data."""
    held, need, fields = bytearray(), 0, {}
    for piece in pieces:
        held += piece
        while True:
            if not need:
                end = held.find(b"\r\n\r\n")
                if end < 0:
                    break
                fields = _fields(bytes(held[:end]))
                need = end + 4 + int(fields["content-length"]) + 4
            if len(held) < need:
                break
            yield fields, bytes(held[:need])
            del held[:need]
            need = 0
    if held.strip():
        raise ValueError("the archive ends within a record")


def normalise_archives(files: DataFrame, folder: str) -> DataFrame:
    """Rewrite WARC files (column ``path``) with one gzip member per record, each beside an index.

    The index has a line per record: offset, length, type and record id, separated by tabs. Returns
    ``path`` and ``index`` of every file.
    """
    ship_code(files.sparkSession)

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            store, place = filesystem(path)
            target = f"{folder}/{re.sub(r'[.]warc[.]gz$', '', path.rsplit('/', 1)[-1])}-{TaskContext.get().taskAttemptId()}"
            out_store, out_place = filesystem(target)
            out_store.create_dir(out_place.rsplit("/", 1)[0], recursive=True)
            lines, offset = [], 0
            with store.open_input_stream(place, compression=None) as source, \
                    out_store.open_output_stream(f"{out_place}.warc.gz", compression=None) as out:
                for fields, record in split_records(_inflated(source)):
                    member = zlib.compress(record, 4, _GZIP)
                    out.write(member)
                    lines.append(f"{offset}\t{len(member)}\t{fields['warc-type']}\t{fields['warc-record-id']}\n")
                    offset += len(member)
            write_file(f"{target}.index", "".join(lines).encode())
            yield pa.RecordBatch.from_pylist([{"path": f"{target}.warc.gz", "index": f"{target}.index"}])

    return Workspace(files.sparkSession, "warc-index").save(
        files.repartition(max(1, files.count())).mapInArrow(rewrite, "path string, index string"))


def _page_number(name: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", name or "")
    return int(found[1]) if found else None


def read_archives(files: DataFrame) -> DataFrame:
    """Fetch every record that the indexes of ``files`` list.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest`` (SHA-256 of the full payload; a
    revisit record names both), ``record_type`` and ``refers_to``.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (row for batch in batches for row in batch.to_pylist()):
            store, place = filesystem(file["index"])
            with store.open_input_stream(place, compression=None) as source:
                places = [line.split("\t") for line in source.read().decode().splitlines()]
            store, place = filesystem(file["path"])
            with store.open_input_file(place) as source:
                for k in range(0, len(places), 1000):
                    yield pa.RecordBatch.from_pylist([_describe(zlib.decompress(source.read_at(int(length), int(offset)), _GZIP))
                                                      for offset, length, *_ in places[k:k + 1000]], schema)

    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64())])
    return files.repartition(max(1, files.count())).mapInArrow(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def _describe(record: bytes) -> dict:
    head, _, block = record.partition(b"\r\n\r\n")
    http, _, payload = block[:-4].partition(b"\r\n\r\n")
    fields = _fields(head)
    revisit = fields["warc-type"] == "revisit"
    return {"page_id": _page_number(fields["warc-record-id"]), "record_type": fields["warc-type"],
            "payload_bytes": int(_fields(http)["content-length"]) if revisit else len(payload),
            "payload_digest": fields["warc-payload-digest"].removeprefix("sha256:") if revisit else hashlib.sha256(payload).hexdigest(),
            "refers_to": _page_number(fields.get("warc-refers-to"))}


def page_archives(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Archive all ``pages`` in a new folder under ``target`` (by default the warehouse folder),
    normalise the archives, and return what their records hold."""
    place = fresh_subdir(target or warehouse_dir(spark), "web-archive")
    whole = write_archives(read_table(spark, folder, "pages"), f"{place}/streams")
    return read_archives(normalise_archives(whole, f"{place}/records"))
