"""Web archives: pages as compressed WARC records, found again through a two-level capture index.

Every record is a gzip member of its own, so that it can be read alone. The index lists the captures by
their address with the host reversed (``org,example,www)/path``), which puts a site's pages together. Sorted
entries are compressed in blocks, and a sparse directory holds each block's first entry. A search finds the
block in the directory, reads that range of the index, searches the block, and reads the record's range.

Spark's text writer writes both kinds of file, so a lost task leaves no halves behind and any file system
will do. It ends each row with a zero byte, which stands for the last byte of a gzip member's length field.

A page whose payload of LEAST_SHARED bytes or more also occurs under a smaller page_id becomes a revisit
record, which refers to that page. Null payloads are empty. A row without a page_id is referred to by none;
repeated rows with the smallest page_id all keep their payload. Pages without an address come first in the
index. An empty table gives archives without records.
"""

import datetime as dt
import gzip
import re
import zlib
from bisect import bisect_left
from collections.abc import Callable, Iterator
from hashlib import sha256

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliotel.session import run_dir, shared_dir

LEAST_SHARED = 100
#: Entries of an index block at least, and blocks that the directory lists, about.
BLOCK_ENTRIES, DIRECTORY = 2_000, 50_000
#: Shared payloads whose first pages are sent to every task; more of them are joined by a shuffle.
BROADCAST_ROWS = 100_000
CAPTURE = "key string, file string, offset long, length long"
RECORD = "page_id string, url string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary"
_CHUNK = 1 << 20
_TYPES = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}


def compressed(data: bytes) -> bytes:
    """A gzip member without its last byte, which has to be zero: after 16 MiB or more an empty member follows."""
    member = gzip.compress(data, 1, mtime=0)
    return (member if member[-1] == 0 else member + gzip.compress(b"", mtime=0))[:-1]


def write_members(rows: DataFrame, path: str) -> None:
    """Write the only column of ``rows``, made by :func:`compressed`, as gzip files."""
    rows.select(F.col(rows.columns[0]).cast("string")).write.option("lineSep", "\0").text(path)


def _opened(file: str):
    system, path = pafs.FileSystem.from_uri(re.sub("^file:/+", "file:///", file))
    return system.open_input_file(path)


def members(file: str) -> Iterator[tuple[int, int, bytes]]:
    """Offset, length and content of each gzip member that is not empty."""
    with _opened(file) as held:
        start, at, rest, size = 0, 0, b"", held.size()
        while start < size:
            reader, parts, used = zlib.decompressobj(31), [], 0
            while not reader.eof:
                if not rest:
                    rest = held.read_at(_CHUNK, at)
                    at += len(rest)
                    if not rest:
                        raise EOFError(f"{file} ends within a record")
                parts.append(reader.decompress(rest))
                used += len(rest) - len(reader.unused_data)
                rest = reader.unused_data
            content = b"".join(parts)
            if content:
                yield start, used, content
            start += used


def _batches(rows: Iterator[tuple], schema: str, size: int = 1_000) -> Iterator[pa.RecordBatch]:
    columns = [c.split() for c in schema.split(", ")]
    held: list = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, _TYPES[t]) for c, (_, t) in zip(zip(*held), columns)], [n for n, _ in columns])
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, _TYPES[t]) for c, (_, t) in zip(zip(*held), columns)], [n for n, _ in columns])


def _scan(spark: SparkSession, path: str, key: Callable[[bytes], str]) -> DataFrame:
    """A capture for each member of the files in ``path``, with a key read from its content."""
    def each(batches):
        files = (file for batch in batches for file in batch.column(0).to_pylist())
        yield from _batches(((key(content), file, start, n) for file in files for start, n, content in members(file)), CAPTURE)

    return spark.read.format("binaryFile").load(path).where("length > 0").select("path").mapInArrow(each, CAPTURE)


def address(url: str | None) -> str:
    """Where a page is filed: its host reversed, then the rest."""
    scheme, found, rest = _plain(url or "").partition("://")
    if not found:
        return ")" + scheme
    end = re.search("[/?#]|$", rest).start()
    return ",".join(reversed(rest[:end].lower().split("."))) + ")" + rest[end:]


def _plain(url: str) -> str:
    """``url`` with blanks and control characters escaped, so that it fits into a header line."""
    return re.sub("[\0-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)


def _key(url: str | None, page_id: str | None) -> str:
    return f"{address(url)} {page_id or ''}"


def record(page_id: str | None, url: str | None, payload: bytes, refers_to: str | None, captured: str) -> bytes:
    """A WARC record: a response with its payload, or a revisit that refers to another page."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    head = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:page:{page_id or ''}>", "WARC-Date": captured}
    if url is not None:
        head["WARC-Target-URI"] = _plain(url)
    if refers_to is not None:
        head |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    head |= {"WARC-Payload-Digest": "sha256:" + sha256(payload).hexdigest(), "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    return ("WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in head.items()) + "\r\n").encode() + block + b"\r\n\r\n"


def _headers(data: bytes) -> tuple[dict, bytes]:
    head, _, rest = data.partition(b"\r\n\r\n")
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:]), rest


def _page_of(uri: str | None) -> str | None:
    return uri.removeprefix("<urn:page:").removesuffix(">") or None if uri else None


def parse(data: bytes, with_payload: bool = True) -> tuple:
    """The fields of RECORD. Size and digest come from the payload itself, or from a revisit's headers."""
    head, rest = _headers(data)
    http, payload = _headers(rest[:int(head["Content-Length"])])
    fields = (_page_of(head["WARC-Record-ID"]), head.get("WARC-Target-URI"), head["WARC-Type"], _page_of(head.get("WARC-Refers-To")))
    if head["WARC-Type"] == "revisit":
        return *fields, int(http["Content-Length"]), head["WARC-Payload-Digest"].removeprefix("sha256:"), None
    return *fields, len(payload), sha256(payload).hexdigest(), payload if with_payload else None


def write_archives(pages: DataFrame, path: str, captured: dt.datetime | None = None) -> None:
    """Write ``pages`` (page_id, url, html) as WARC files, each shared payload once."""
    shared_dir(pages.sparkSession)
    date = (captured or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.select("page_id", F.col("url").cast("string"), F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    digest = F.when(F.octet_length("html") >= LEAST_SHARED, F.sha2("html", 256))
    shared = (pages.select("page_id", digest.alias("shared")).where("shared is not null").groupBy("shared")
              .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").select("shared", "first").checkpoint())
    if shared.count() <= BROADCAST_ROWS:
        shared = F.broadcast(shared)

    @F.arrow_udf("binary")
    def packed(page_id: pa.Array, url: pa.Array, html: pa.Array, refers_to: pa.Array) -> pa.Array:
        rows = zip(page_id.to_pylist(), url.to_pylist(), html.cast(pa.binary()).to_pylist(), refers_to.to_pylist())
        return pa.array([compressed(record(*row, date)) for row in rows], pa.binary())

    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).cast("string")
    write_members(pages.withColumn("shared", digest).join(shared, "shared", "left")
                  .select(packed(F.col("page_id").cast("string"), "url", "html", refers_to).alias("record")), path)


def write_index(spark: SparkSession, archives: str, path: str) -> None:
    """List the captures of all files in ``archives`` in sorted, compressed blocks."""
    shared_dir(spark)

    def key(data: bytes) -> str:
        head, _ = _headers(data)
        return _key(head.get("WARC-Target-URI"), _page_of(head["WARC-Record-ID"]))

    captures = _scan(spark, archives, key).checkpoint()
    entries = max(BLOCK_ENTRIES, -(-captures.count() // DIRECTORY))

    def blocks(batches):
        lines: list = []
        for batch in batches:
            lines += ["\t".join(map(str, row)) for row in zip(*[c.to_pylist() for c in batch.columns])]
            while len(lines) >= entries:
                yield pa.RecordBatch.from_arrays([pa.array([compressed("\n".join(lines[:entries]).encode())])], ["block"])
                lines = lines[entries:]
        if lines:
            yield pa.RecordBatch.from_arrays([pa.array([compressed("\n".join(lines).encode())])], ["block"])

    n_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = ["key", "file", "offset"]
    write_members(captures.repartitionByRange(n_tasks, *order).sortWithinPartitions(*order).mapInArrow(blocks, "block binary"), path)


def find(index: str, wanted: DataFrame) -> DataFrame:
    """Captures whose entries begin with a text of ``wanted`` (one column), such as ``org,example)/`` for a site."""
    spark = wanted.sparkSession
    directory = sorted(tuple(r) for r in _scan(spark, index, lambda data: data.partition(b"\n")[0].decode()).collect())
    firsts = [d[0] for d in directory]

    def search(batches):
        at, lines = -1, []
        for text in (text for batch in batches for text in batch.column(0).to_pylist()):
            block = max(bisect_left(firsts, text) - 1, 0)
            while block < len(firsts) and (firsts[block] < text or firsts[block].startswith(text)):
                if block != at:
                    _, file, start, n = directory[block]
                    with _opened(file) as held:
                        at, lines = block, gzip.decompress(held.read_at(n, start)).decode().split("\n")
                for k in range(bisect_left(lines, text), len(lines)):
                    if not lines[k].startswith(text):
                        break
                    key, file, start, n = lines[k].split("\t")
                    yield key, file, int(start), int(n)
                block += 1

    wanted = wanted.where(F.col(wanted.columns[0]).isNotNull()).distinct()
    n_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (wanted.repartitionByRange(n_tasks, wanted.columns[0]).sortWithinPartitions(wanted.columns[0])
            .mapInArrow(lambda batches: _batches(search(batches), CAPTURE), CAPTURE))


def read_records(captures: DataFrame, with_payload: bool = True) -> DataFrame:
    """Read each capture's range of its archive; a task reads neighbouring records."""
    def read(batches):
        file, held = None, None
        for name, start, n in (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns])):
            if name != file:
                file, held = name, _opened(name)
            yield parse(gzip.decompress(held.read_at(n, start)), with_payload)

    n_tasks = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (captures.select("file", "offset", "length").repartitionByRange(n_tasks, "file", "offset").sortWithinPartitions("file", "offset")
            .mapInArrow(lambda batches: _batches(read(batches), RECORD, 100), RECORD))


def page_entries(pages: DataFrame) -> DataFrame:
    """What :func:`find` takes to get the captures of just these pages (page_id, url)."""
    @F.arrow_udf("string")
    def entry(url: pa.Array, page_id: pa.Array) -> pa.Array:
        return pa.array([_key(*row) + "\t" for row in zip(url.to_pylist(), page_id.to_pylist())], pa.string())

    return pages.select(entry(F.col("url").cast("string"), F.col("page_id").cast("string")).alias("entry"))


def archive_report(pages: DataFrame, path: str | None = None) -> DataFrame:
    """Archive ``pages`` under ``path`` (a new run folder by default), index the archives and read every page back."""
    path = path or run_dir(pages.sparkSession, "web_archive")
    write_archives(pages, f"{path}/archives")
    write_index(pages.sparkSession, f"{path}/archives", f"{path}/index")
    kind = pages.schema["page_id"].dataType.simpleString()
    return (read_records(find(f"{path}/index", page_entries(pages)), with_payload=False)
            .select(F.col("page_id").cast(kind), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind)))
