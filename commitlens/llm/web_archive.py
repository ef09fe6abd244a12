"""Web archives (WARC 1.1) as a Spark data source: one gzip member per record, read sequentially.

``rows.write.format("warc")`` writes archives and ``spark.read.format("warc")`` reads them, after
``register(spark)``. Tasks write into a folder of their job, and only files of tasks that succeeded are
moved to the target, so lost executors and repeated tasks leave no half or double archive. The reader
decompresses piece by piece and frames each record by its Content-Length; a record of any size passes
in bounded memory unless its payload is asked for. Paths may be local or any URI that pyarrow opens.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage

from commitlens.functions.shipping import ship_by_value
from commitlens.operators.joins import join_hot_keys

ship_by_value(__name__)

CHUNK = 1 << 18
# Archives are closed once they reach this size, so that reading them is dealt out evenly.
ARCHIVE_BYTES = 128 << 20
# Shorter payloads are stored again: a reference would take as much room.
LEAST_SHARED_BYTES = 100
BATCH_ROWS, BATCH_BYTES = 2048, 8 << 20
END = b"\r\n\r\n"
RECORD = pa.schema([
    ("record_id", pa.string()), ("record_type", pa.string()), ("uri", pa.string()), ("refers_to", pa.string()),
    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("intact", pa.bool_()), ("payload", pa.binary())])


def _lines(first: str, fields: dict) -> bytes:
    return "\r\n".join([first, *(f"{k}: {v}" for k, v in fields.items() if v is not None)]).encode() + END


def _fields(head: bytes) -> dict[str, str]:
    """Header fields by lower-case name."""
    pairs = (line.split(":", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ":" in line)
    return {k.strip().lower(): v.strip() for k, v in pairs}


def packed_record(record_id: str, uri: str | None, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    """One record as a gzip member: a response with its payload, or a revisit of an equal one without."""
    http = _lines("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    block = http if refers_to else http + payload
    head = _lines("WARC/1.1", {
        "WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Target-URI": None if uri is None else quote(uri, safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": f"sha256:{digest}", "WARC-Refers-To": f"<{refers_to}>" if refers_to else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if refers_to else None,
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)})
    packer = zlib.compressobj(wbits=31)
    return packer.compress(head) + packer.compress(block) + packer.compress(END) + packer.flush()


class Members:
    """The gzip members of a stream, one after another, each as pieces of bounded size."""

    def __init__(self, source):
        self.source, self.ahead = source, b""

    def __iter__(self) -> Iterator[Iterator[bytes]]:
        while self.ahead or self._more():
            yield self._pieces()

    def _more(self) -> bytes:
        self.ahead = self.source.read(CHUNK)
        return self.ahead

    def _pieces(self) -> Iterator[bytes]:
        unpacker = zlib.decompressobj(wbits=31)
        while not unpacker.eof:
            data = self.ahead or self._more()
            piece = unpacker.decompress(data, CHUNK)
            self.ahead = unpacker.unused_data if unpacker.eof else unpacker.unconsumed_tail
            if not data and not piece:
                raise ValueError("the archive ends within a record")
            yield piece


class Pieces:
    """Bytes that arrive in pieces, taken up to a mark or by number."""

    def __init__(self, pieces: Iterator[bytes]):
        self.pieces, self.held = pieces, b""

    def until(self, mark: bytes, limit: int) -> tuple[bytes, int]:
        """The bytes before the mark, and how many were taken with it; the mark must come within ``limit`` bytes."""
        while (at := self.held.find(mark)) < 0 and len(self.held) < limit:
            piece = next(self.pieces, None)
            if piece is None:
                break
            self.held += piece
        if at < 0 or at + len(mark) > limit:
            raise ValueError("a record has no end of its header")
        taken, self.held = self.held[:at], self.held[at + len(mark):]
        return taken, at + len(mark)

    def take(self, n: int) -> Iterator[bytes]:
        """The next n bytes, or fewer if the member ends before."""
        while n > 0:
            if not self.held:
                self.held = next(self.pieces, None)
                if self.held is None:
                    self.held = b""
                    return
            part, self.held = self.held[:n], self.held[n:]
            n -= len(part)
            yield part

    def rest(self) -> bytes:
        return self.held + b"".join(self.pieces)


def read_record(pieces: Iterator[bytes], with_payload: bool) -> dict:
    """One record: framed by its Content-Length, its payload checked against its digest."""
    data = Pieces(pieces)
    fields = _fields(data.until(END, 1 << 20)[0])
    size = int(fields["content-length"])
    kind, stated = fields.get("warc-type"), fields.get("warc-payload-digest", "").removeprefix("sha256:") or None
    http = {}
    left = size
    if fields.get("content-type", "").startswith("application/http"):
        head, taken = data.until(END, size)
        http, left = _fields(head), size - taken
    digest, length, kept = hashlib.sha256(), 0, []
    for part in data.take(left):
        digest.update(part)
        length += len(part)
        if with_payload:
            kept.append(part)
    intact = length == left and data.rest() == END
    if kind == "revisit":  # the payload is that of the record it refers to
        found, length, kept = stated, int(http.get("content-length", 0)), None
    else:
        found = digest.hexdigest()
        intact &= stated in (None, found)
    unwrap = lambda name: fields[name].strip("<>") if name in fields else None
    return {"record_id": unwrap("warc-record-id"), "record_type": kind, "uri": fields.get("warc-target-uri"),
            "refers_to": unwrap("warc-refers-to"), "payload_bytes": length, "payload_digest": found, "intact": intact,
            "payload": b"".join(kept) if with_payload and kept is not None else None}


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


@dataclass
class Written(WriterCommitMessage):
    files: list[str]


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, path: str, archive_bytes: int):
        self.path, self.archive_bytes, self.job = path, archive_bytes, uuid.uuid4().hex

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, folder = _open(self.path)
        store.create_dir(f"{folder}/_job-{self.job}", recursive=True)
        files, sink, size = [], None, 0
        for batch in iterator:
            rows = [batch.column(c) for c in ("record_id", "uri", "payload", "payload_digest", "refers_to")]
            for k in range(batch.num_rows):
                if sink is None or size >= self.archive_bytes:
                    if sink is not None:
                        sink.close()
                    files.append(f"{uuid.uuid4().hex}.warc.gz")
                    sink, size = store.open_output_stream(f"{folder}/_job-{self.job}/{files[-1]}", compression=None), 0
                record = packed_record(*[x[k].as_py() for x in rows])
                sink.write(record)
                size += len(record)
        if sink is not None:
            sink.close()
        return Written(files)

    def commit(self, messages: list[Written | None]) -> None:
        store, folder = _open(self.path)
        for name in (f for m in messages if m for f in m.files):
            store.move(f"{folder}/_job-{self.job}/{name}", f"{folder}/{name}")
        self.abort(messages)

    def abort(self, messages: list[Written | None]) -> None:
        """Remove this job's own folder, with what tasks left that failed or ran twice."""
        store, folder = _open(self.path)
        if store.get_file_info(f"{folder}/_job-{self.job}").type != fs.FileType.NotFound:
            store.delete_dir(f"{folder}/_job-{self.job}")


class WarcReader(DataSourceReader):
    def __init__(self, path: str, with_payload: bool):
        self.path, self.with_payload = path, with_payload

    def partitions(self) -> list[InputPartition]:
        store, folder = _open(self.path)
        found = store.get_file_info(fs.FileSelector(folder)) if store.get_file_info(folder).type == fs.FileType.Directory \
            else [store.get_file_info(folder)]
        names = sorted((-f.size, f.path) for f in found if f.type == fs.FileType.File and not f.base_name.startswith(("_", ".")))
        return [InputPartition(name) for _, name in names] or [InputPartition(None)]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        if partition.value is None:
            return
        schema = RECORD if self.with_payload else RECORD.remove(len(RECORD) - 1)
        with _open(self.path)[0].open_input_stream(partition.value, compression=None) as source:
            rows, size = [], 0
            for member in Members(source):
                try:
                    rows.append(read_record(member, self.with_payload))
                except (ValueError, KeyError, zlib.error) as fault:
                    raise ValueError(f"{partition.value} cannot be read on: {fault}") from fault
                size += len(rows[-1]["payload"] or b"")
                if len(rows) == BATCH_ROWS or size >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)


class WarcSource(DataSource):
    """Options: ``payload`` (true to read payloads too), ``archive_bytes`` (size at which an archive is closed)."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        columns = "record_id string, record_type string, uri string, refers_to string, payload_bytes long, payload_digest string, intact boolean"
        return columns + (", payload binary" if self._with_payload() else "")

    def _with_payload(self) -> bool:
        return self.options.get("payload", "false").lower() == "true"

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], self._with_payload())

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added; choose a new folder instead of overwriting one")
        return WarcWriter(self.options["path"], int(self.options.get("archive_bytes", ARCHIVE_BYTES)))


def register(spark: SparkSession) -> None:
    """Make the format ``warc`` known to the session."""
    spark.dataSource.register(WarcSource)


def shared_payloads(pages: DataFrame) -> DataFrame:
    """Archive records for ``pages`` (page_id, url, html): of equal payloads only the first is stored.

    Of pages with equal html of at least 100 bytes, the one with the least page_id gets a record with the
    payload, and the others refer to it. Null html counts as empty. Rows that share the least id each keep
    their payload; rows without an id refer to it, and keep theirs where no equal page has an id.
    """
    digest = F.sha2(F.coalesce("html", F.lit("")), 256)
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"), digest.alias("payload_digest"))
    first = (pages.where(F.octet_length("html") >= LEAST_SHARED_BYTES).groupBy(digest.alias("payload_digest"))
             .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1 and first is not null").checkpoint())
    linked = join_hot_keys(rows, first, ["payload_digest"], "n", "page_id", how="left")
    name = lambda c: F.concat(F.lit("urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")))
    return linked.select(name("page_id").alias("record_id"), F.col("url").alias("uri"), "payload", "payload_digest",
                         F.when(~F.col("page_id").eqNullSafe(F.col("first")) & F.col("first").isNotNull(), name("first")).alias("refers_to"))


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` as archives into the new ``folder`` and return what the reader finds there, one row per page.

    Columns: page_id, uri, record_type (response or revisit), refers_to (page_id), payload_bytes,
    payload_digest (SHA-256, computed again from what was read) and intact (framing and digest agree).
    An empty table gives no rows. Columns other than page_id, url and html are ignored.
    """
    spark, kind = pages.sparkSession, pages.schema["page_id"].dataType
    register(spark)
    shared_payloads(pages).write.format("warc").mode("append").save(folder)
    page = lambda c: F.nullif(F.regexp_replace(c, "^urn:page:", ""), F.lit("")).cast(kind)
    return spark.read.format("warc").load(folder).select(
        page("record_id").alias("page_id"), "uri", "record_type", page("refers_to").alias("refers_to"),
        "payload_bytes", "payload_digest", "intact")
