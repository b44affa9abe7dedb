"""Web archives: pages written as WARC records, and payloads read back from them.

Writing stores each distinct payload once; later captures of it become revisit
records.  Bodies keep the chunked transfer framing of HTTP, and a record longer
than a segment goes on in continuation records.  Reading parses records in
place; only segmented ones are shuffled, by the record they began in, put in
order, checked against the declared total length and decoded.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

END = "\r\n\r\n"
CHUNK_BYTES = 16 << 10
SEGMENT_BYTES = 256 << 10
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
_RECORD = "record_id string, type string, page_id bigint, refers_to string, digest string, origin_id string, segment int, total_length bigint, block binary"
_PAYLOAD = "record_id string, type string, page_id bigint, refers_to string, digest string, payload binary, intact boolean"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def frame(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """Chunked transfer framing."""
    parts = [b"%x\r\n%b\r\n" % (len(payload[a: a + size]), payload[a: a + size]) for a in range(0, len(payload), size)]
    return b"".join([*parts, b"0\r\n\r\n"])


def unframe(body: bytes) -> tuple[bytes, bool]:
    """The payload of a chunked body, and whether the framing is whole."""
    parts, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        size = re.match(rb"[0-9A-Fa-f]+", body[at:end]) if end >= 0 else None
        if not size:
            return b"".join(parts), False
        n = int(size[0], 16)
        if n == 0:
            return b"".join(parts), True
        parts.append(body[end + 2: end + 2 + n])
        if len(parts[-1]) < n:
            return b"".join(parts), False
        at = end + 2 + n + 2


def _records(page_id, key: int, url: str | None, html: bytes, response_id, response_key: int, date: str, segment_bytes: int) -> Iterator[bytes]:
    """The records of one page, without the blank lines that end a record."""
    name = lambda page, k, part=1: f"<urn:x-page:{'' if page is None else page}:{k & (2**64 - 1):016x}:{part}>"
    revisit = response_id is not None
    block = _HTTP if revisit else _HTTP + frame(html)
    parts = [block[a: a + segment_bytes] for a in range(0, len(block), segment_bytes)]
    for number, part in enumerate(parts, 1):
        head = {"WARC-Type": "continuation" if number > 1 else "revisit" if revisit else "response",
                "WARC-Record-ID": name(page_id, key, number), "WARC-Date": date,
                "Content-Type": "application/http;msgtype=response", "Content-Length": len(part)}
        if url:
            head["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
        if number == 1:
            head["WARC-Payload-Digest"] = "sha1:" + payload_digest(html)
            head |= {"Page-ID": page_id} if page_id is not None else {}
            head |= {"WARC-Refers-To": name(response_id, response_key), "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"} if revisit else {}
        if len(parts) > 1:
            head["WARC-Segment-Number"] = number
            head |= {"WARC-Segment-Origin-ID": name(page_id, key)} if number > 1 else {}
            head |= {"WARC-Segment-Total-Length": len(block)} if number == len(parts) else {}
        yield b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode() + b"\r\n" + part


def write_archive(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", least_shared: int = 0, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write ``pages(page_id, url, html)`` as gzipped WARC files into ``folder``.

    Of pages with equal payloads of at least ``least_shared`` bytes, the one of
    smallest page_id is stored (all its rows, if it comes repeatedly) and the
    others refer to it.  Null html is an empty payload.  Pages without id are
    stored unless a page with id has their payload.
    """
    html = F.coalesce("html", F.lit(""))
    keyed = pages.select("page_id", "url", html.alias("html"), F.xxhash64("page_id", "url", html).alias("key"), F.sha2(html.cast("binary"), 256).alias("same"))
    first = (keyed.where((F.octet_length("html") >= least_shared) & F.col("page_id").isNotNull()).groupBy("same")
             .agg(F.min(F.struct("page_id", "key")).alias("first"), F.count("*").alias("n")))
    # Only payloads with several captures need the join; texts stay where they are otherwise.
    later = keyed.select("key", "page_id", "same").join(first, "same").where(~F.col("page_id").eqNullSafe(F.col("first.page_id"))).select(
        "key", F.col("first.page_id").alias("response_id"), F.col("first.key").alias("response_key")).distinct()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch[c].to_pylist() for c in ("page_id", "key", "url")), batch["html"], *(batch[c].to_pylist() for c in ("response_id", "response_key")))
            for page_id, key, url, text, response_id, response_key in rows:
                made = list(_records(page_id, key, url, text.as_buffer().to_pybytes(), response_id, response_key, date, segment_bytes))
                yield pa.RecordBatch.from_arrays([pa.array(made, pa.binary())], ["record"])

    (keyed.join(later, "key", "left").select("page_id", "key", "url", "html", "response_id", "response_key").mapInArrow(run, "record binary")
     .select(F.col("record").cast("string")).write.option("lineSep", END).option("compression", "gzip").text(folder))


def _unzip(raw: bytes) -> bytes:
    """All gzip members of a file, or the file itself if it isn't zipped."""
    out = []
    while raw[:2] == b"\x1f\x8b":
        reader = zlib.decompressobj(31)
        out.append(reader.decompress(raw) + reader.flush())
        raw = reader.unused_data
    return b"".join([*out, raw])


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def row(head: dict[str, str], block: bytes) -> tuple:
        number = lambda name: int(head[name]) if head.get(name, "").isdigit() else None
        page = head.get("page-id")
        own = head.get("warc-record-id")
        return (own, head.get("warc-type"), int(page) if page else None, head.get("warc-refers-to"),
                head.get("warc-payload-digest", "").removeprefix("sha1:") or None, head.get("warc-segment-origin-id", own),
                number("warc-segment-number"), number("warc-segment-total-length"), block)

    kinds = [pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.int32(), pa.int64(), pa.binary()]
    names = [part.split()[0] for part in _RECORD.split(", ")]
    for batch in batches:
        for content in batch["content"]:
            data, at, rows, held = _unzip(content.as_buffer().to_pybytes()), 0, [], 0
            while (at := data.find(b"WARC/", at)) >= 0 and (end := data.find(b"\r\n\r\n", at)) >= 0:
                lines = data[at:end].decode("utf-8", "replace").split("\r\n")[1:]
                head = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
                size = int(head.get("content-length", "0"))
                rows.append(row(head, data[end + 4: end + 4 + size]))
                at, held = end + 4 + size, held + size
                if held > 4 << 20:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come by origin and segment; each origin gives one payload."""
    def payloads(rows: list[dict]) -> list[dict]:
        # A page captured twice under one name gives its segments twice.
        copies = sum(r["segment"] == rows[0]["segment"] for r in rows)
        rows = list({r["segment"]: r for r in rows}.values())
        first, block = rows[0], b"".join(r["block"] for r in rows)
        total = next((r["total_length"] for r in rows if r["total_length"] is not None), None)
        segmented = first["segment"] is not None
        whole = not segmented or ([r["segment"] for r in rows] == list(range(1, len(rows) + 1)) and total == len(block))
        head, _, body = block.partition(b"\r\n\r\n")
        if first["type"] != "revisit" and re.search(rb"(?im)^transfer-encoding:\s*chunked", head):
            body, framed = unframe(body)
            whole = whole and framed
        intact = whole and (first["type"] == "revisit" or first["digest"] in (None, payload_digest(body)))
        return copies * [{k: first[k] for k in ("record_id", "type", "page_id", "refers_to", "digest")} | {"payload": body, "intact": intact}]

    schema = pa.schema([("record_id", pa.string()), ("type", pa.string()), ("page_id", pa.int64()), ("refers_to", pa.string()),
                        ("digest", pa.string()), ("payload", pa.binary()), ("intact", pa.bool_())])
    waiting: list[dict] = []
    for batch in batches:
        out, held = [], 0
        for at in range(batch.num_rows):
            row = batch.slice(at, 1).to_pylist()[0]
            if waiting and waiting[0]["origin_id"] != row["origin_id"]:
                out += payloads(waiting)
                held += len(out[-1]["payload"])
                waiting = []
            waiting.append(row)
            if held > 4 << 20:
                yield pa.RecordBatch.from_pylist(out, schema)
                out, held = [], 0
        if out:
            yield pa.RecordBatch.from_pylist(out, schema)
    if waiting:
        yield pa.RecordBatch.from_pylist(payloads(waiting), schema)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """``record_id, type, page_id, refers_to, digest, payload, intact``, one row per page record.

    ``intact`` is false where segments are missing, the total length or the
    digest disagrees, or the transfer framing is broken; the payload then holds
    what could be read.  A revisit's payload is empty: it is that of ``refers_to``.
    """
    records = spark.read.format("binaryFile").load(folder).select("content").mapInArrow(_parse, _RECORD)
    whole = records.where("segment is null").mapInArrow(_decode, _PAYLOAD)
    parts = records.where("segment is not null")
    return whole.unionByName(parts.repartition("origin_id").sortWithinPartitions("origin_id", "segment").mapInArrow(_decode, _PAYLOAD))


def archive_report(archive: DataFrame) -> DataFrame:
    """Per page of :func:`read_archive`: ``page_id, payload_bytes, payload_digest, record_type, refers_to, intact``."""
    own = archive.select("record_id", "page_id", "type", F.col("refers_to").alias("response"), "digest", F.octet_length("payload").cast("bigint").alias("n"), "intact")
    told = own.where("type = 'response'").select(F.col("record_id").alias("response"), F.col("page_id").alias("refers_to"), F.col("n").alias("full")).dropDuplicates(["response"])
    return own.join(told, "response", "left").select(
        "page_id", F.when(F.col("type") == "revisit", F.col("full")).otherwise(F.col("n")).alias("payload_bytes"),
        F.col("digest").alias("payload_digest"), F.col("type").alias("record_type"), "refers_to", "intact")
