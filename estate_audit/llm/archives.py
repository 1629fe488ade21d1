"""Web archives (WARC) of pages, and a capture history merged from them.

Pages are written to compressed archives in the cluster's shared folder, one gzip member per
record, so that each can be read alone. A page whose payload another one has too becomes a
revisit record, which names that page in place of the payload.

The history is an index of all archives. Reading them gives runs of captures, each sorted by
the key of the URL and the time. The runs are cut at the same places into ranges, and the
parts of a range are merged by a loser tree, so a URL with very many captures is spread over
several tasks like any others.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estate_audit.jobs import work_dir
from estate_audit.llm.storage import saved

#: Compressed bytes after which a task begins another archive.
ARCHIVE_BYTES = 1_000_000_000
#: Captures sorted at a time, and captures merged by one task.
RUN, RANGE = 100_000, 1_000_000
#: Captures for each key that helps to choose the ranges.
SAMPLED = 100_000
NAMED = "urn:capture:"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURE = pa.struct(
    [
        ("url_key", pa.string()),
        ("captured", pa.string()),
        ("archive", pa.string()),
        ("offset", pa.int64()),
        ("length", pa.int64()),
        ("key", pa.string()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.string()),
    ]
)
CAPTURE_SQL = (
    "url_key string, captured string, archive string, offset bigint, length bigint, key string, "
    "payload_bytes bigint, payload_digest string, record_type string, refers_to string"
)
ORDER = ("url_key", "captured", "archive", "offset")


def shared(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path, which may be a URI, and the path there."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", path))


def record(key: str | None, url: str | None, captured: datetime, payload: bytes, digest: str, first: str | None) -> bytes:
    """One WARC record: a response, or a revisit of the capture `first`."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if first is not None else http + payload
    headers = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": f"<{NAMED}{quote(key, safe='')}>" if key is not None else f"<urn:uuid:{uuid.uuid4()}>",
        "WARC-Date": captured.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ"),
        "WARC-Target-URI": quote(url, safe="!#$%&'()*+,/:;=?@[]~") if url else None,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": SAME_PAYLOAD if first is not None else None,
        "WARC-Refers-To": f"<{NAMED}{quote(first, safe='')}>" if first is not None else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def url_key(url: str) -> str:
    """A URL in sorting order: the parts of its host from the last to the first, then path and query."""
    host, path = re.match("([^/?#]*)([^#]*)", url.partition("://")[2] or url).groups()
    host = host.lower().removeprefix("www.").split(".")
    return f"{','.join(reversed(host))}){path.lower() or '/'}" if url else ""


def members(stream: pa.NativeFile) -> Iterator[tuple[int, int, bytes]]:
    """Offset, length and content of each gzip member."""
    offset, data = 0, b""
    while data or (data := stream.read(1 << 20)):
        member, parts, length = zlib.decompressobj(31), [], 0
        while not member.eof:
            if not data and not (data := stream.read(1 << 20)):
                raise EOFError("the archive ends within a record")
            parts.append(member.decompress(data))
            length += len(data) - len(member.unused_data)
            data = member.unused_data
        yield offset, length, b"".join(parts)
        offset += length


def fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def captures(archive: str) -> Iterator[tuple]:
    """All captures of an archive, with the payloads of responses checked against their digests."""
    system, path = shared(archive)
    with system.open_input_stream(path, compression=None) as stream:
        for offset, length, content in members(stream):
            head, _, block = content.partition(b"\r\n\r\n")
            warc = fields(head)
            http, _, payload = block[: int(warc["Content-Length"])].partition(b"\r\n\r\n")
            digest, size = warc["WARC-Payload-Digest"].removeprefix("sha256:"), int(fields(http)["Content-Length"])
            if warc["WARC-Type"] == "response" and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
                raise ValueError(f"damaged record at {offset} in {archive}")
            named, first = (
                unquote(value[1:-1].removeprefix(NAMED)) if value.startswith(f"<{NAMED}") else None
                for value in (warc["WARC-Record-ID"], warc.get("WARC-Refers-To", ""))
            )
            place = url_key(warc.get("WARC-Target-URI", "")), warc["WARC-Date"], archive, offset, length
            yield *place, named, size, digest, warc["WARC-Type"], first


def merged(runs: list[Iterator[tuple]]) -> Iterator[tuple]:
    """Sorted runs as one, by a loser tree.

    Each inner node keeps the run that lost there. When the winner's next entry moves up,
    it only meets the losers on its own path.
    """
    size = len(runs)
    heads = [next(run, None) for run in runs]

    def wins(one: int, other: int) -> bool:
        return heads[one] is not None and (heads[other] is None or heads[one] <= heads[other])

    winners, losers = [0] * size + list(range(size)), [0] * size
    for node in range(size - 1, 0, -1):
        one, other = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (one, other) if wins(one, other) else (other, one)
    best = winners[1] if size > 1 else 0
    while size and heads[best] is not None:
        yield heads[best]
        heads[best] = next(runs[best], None)
        node = (size + best) // 2
        while node:
            if not wins(best, losers[node]):
                best, losers[node] = losers[node], best
            node //= 2


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Writes the records of pages to archives in a shared folder; returns each `archive` and its number of `records`.

    The pages have the columns key, url, captured, payload, digest and first. A task that
    runs again writes new files; only those of finished tasks are listed.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = shared(folder)
        system.create_dir(path, recursive=True)
        stream, name, records = None, "", 0
        for batch in batches:
            for row in range(batch.num_rows):
                if stream is None:
                    name, records = f"{uuid.uuid4().hex}.warc.gz", 0
                    stream = system.open_output_stream(f"{path}/{name}", compression=None)
                packer = zlib.compressobj(5, zlib.DEFLATED, 31)
                stream.write(packer.compress(record(*(column[row].as_py() for column in batch.columns))) + packer.flush())
                records += 1
                if stream.tell() > ARCHIVE_BYTES:
                    stream.close()
                    stream = None
                    yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"], "records": [records]})
        if stream is not None:
            stream.close()
            yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"], "records": [records]})

    columns = ("key", "url", "captured", "payload", "digest", "first")
    return saved(pages.select(*columns).mapInArrow(write, "archive string, records bigint"), "archives")


def capture_history(archives: DataFrame) -> DataFrame:
    """All captures of some archives, with their `position` in the order of URL keys and times.

    Captures of one key and time are ordered by archive and offset. About one order key in
    100,000 reaches the driver, where the ranges are chosen.
    """
    files, total = archives.agg(F.count("*"), F.coalesce(F.sum("records"), F.lit(0))).first()

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def run(rows: list[tuple]) -> pa.RecordBatch:
            rows.sort()
            keys = [dict(zip(ORDER, row)) for row in rows if zlib.crc32(f"{row[2]}:{row[3]}".encode()) % SAMPLED == 0]
            return pa.RecordBatch.from_arrays([listed(rows), pa.array([keys], pa.list_(ORDER_TYPE))], ["captures", "sampled"])

        for batch in batches:
            for archive in batch["archive"].to_pylist():
                rows = []
                for row in captures(archive):
                    rows.append(row)
                    if len(rows) == RUN:
                        yield run(rows)
                        rows = []
                if rows:
                    yield run(rows)

    runs = archives.select("archive").repartition(max(1, files)).mapInArrow(
        sort, f"captures array<struct<{CAPTURE_SQL}>>, sampled array<struct<url_key string, captured string, archive string, offset bigint>>"
    )
    runs = saved(runs, "sorted-captures")
    keys = sorted(map(tuple, runs.select(F.inline("sampled")).collect())) if total > RANGE else []
    ranges = min(len(keys) + 1, -(-total // RANGE))
    bounds = [keys[len(keys) * i // ranges] for i in range(1, ranges)]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in batch["captures"]:
                order = list(zip(*(run.values.field(name).to_pylist() for name in ORDER)))
                places = [0, *(bisect_left(order, bound) for bound in bounds), len(order)]
                parts = [(i, run.values.slice(a, b - a)) for i, (a, b) in enumerate(zip(places, places[1:])) if a < b]
                for number, part in parts:
                    whole = pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), part)
                    yield pa.RecordBatch.from_arrays([pa.array([number]), whole], ["range", "captures"])

    parts = saved(runs.select("captures").mapInArrow(cut, f"range bigint, captures array<struct<{CAPTURE_SQL}>>"), "capture-ranges")
    sizes = parts.groupBy("range").agg(F.sum(F.size("captures")).alias("size"))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # a row per range
    starts = sizes.select("range", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))

    def merge(table: pa.Table) -> pa.Table:
        runs = [entries(part) for chunk in table["captures"].chunks for part in chunk]
        rows = listed(merged(runs)).values
        start = table["start"][0].as_py()
        return pa.table([*rows.flatten(), pa.array(range(start, start + len(rows)), pa.int64())], [*CAPTURE.names, "position"])

    return parts.join(starts, "range").groupBy("range").applyInArrow(merge, f"{CAPTURE_SQL}, position bigint")


ORDER_TYPE = pa.struct([CAPTURE.field(name) for name in ORDER])


def listed(rows) -> pa.ListArray:
    """Captures as the only list of an array."""
    columns = list(zip(*rows)) or [[]] * len(CAPTURE)
    values = pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, CAPTURE)], fields=list(CAPTURE))
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def entries(run: pa.ListScalar) -> Iterator[tuple]:
    for start in range(0, len(run.values), 1000):
        yield from zip(*(column.to_pylist() for column in run.values.slice(start, 1000).flatten()))


def archive_pages(
    pages: DataFrame, key: str = "page_id", url: str = "url", payload: str = "html", captured: str | None = None, least: int = 100
) -> DataFrame:
    """Writes every page to web archives, and returns their capture history as read back.

    Of pages with equal payloads of at least `least` bytes, the one with the smallest key is
    a response and the others revisit it; smaller payloads are all responses. Returns for
    each page the key, `payload_bytes` and `payload_digest` (SHA-256) of its full payload,
    `record_type`, `refers_to`, and where it is: `url_key`, `captured`, `position` in the
    history, and `archive`, `offset` and `length` of its record.

    `captured` names a column with the time of capture; without it, or where it is null, the
    time of writing counts. Null payloads are empty, null URLs have an empty key, and pages
    with a null key are responses. Repeated rows are captures of their own; repeated rows of
    the smallest key are all responses. Other columns are left out.
    """
    folder, key_type = work_dir(pages.sparkSession, "web-archives"), pages.schema[key].dataType
    body = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    time = F.coalesce(F.col(captured).cast("timestamp"), F.current_timestamp()) if captured else F.current_timestamp()
    rows = pages.select(
        F.col(key).alias("key"), F.col(url).alias("url"), time.alias("captured"), body.alias("payload"), F.sha2(body, 256).alias("digest")
    )
    large = saved(rows.where((F.octet_length("payload") >= least) & F.col("key").isNotNull()).select("key", "digest"), "payload-digests")
    firsts = large.groupBy("digest").agg(F.min("key").alias("first"), F.max("key").alias("last")).where("first != last")
    copies = large.join(saved(firsts.select("digest", "first"), "first-payloads"), "digest").where("key != first").distinct()
    marked = rows.join(saved(copies, "copied-payloads"), ["key", "digest"], "left")
    texts = {name: F.col(name).cast("string") for name in ("key", "first")}
    history = capture_history(write_archives(marked.withColumns(texts), folder))
    return history.select(
        F.col("key").cast(key_type).alias(key),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast(key_type).alias("refers_to"),
        "url_key",
        F.col("captured").cast("timestamp").alias("captured"),
        "position",
        "archive",
        "offset",
        "length",
    )
