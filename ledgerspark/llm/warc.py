"""Web archives (WARC 1.1) whose repeated payloads are stored once.

Only headers (record id, payload digest and size) are shuffled to find repeats:
of the records with equal payloads the one with the smallest id stays a
response, and the others become revisit records that refer to it and carry no
payload. Archives made elsewhere keep their record ids, HTTP headers and records of
other types. Archives are written by Spark's text writer, one gzip file per task,
with the record terminator as line separator, so any storage that Spark writes
to will do.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.common import join_spread, let
from ledgerspark.session import ship_package

TERMINATOR = "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ID_PREFIX, ID_SUFFIX = "<urn:x-page:", ">"
BATCH_BYTES = 8 << 20
#: Header fields that are written anew when a record becomes a revisit or refers to another response.
REPLACED = ("warc-type", "warc-payload-digest", "warc-block-digest", "warc-profile", "warc-refers-to", "warc-refers-to-target-uri", "warc-refers-to-date", "content-length")


def resolve_revisits(records: DataFrame, min_bytes: int = 100) -> DataFrame:
    """``records`` (columns ``id, uri, payload``) with ``payload_bytes``, ``digest``
    (the payload's SHA-256 in hexadecimal), and ``refers_to`` and ``refers_to_uri``, the id
    and address of the response that a revisit repeats (null for responses).

    Payloads under ``min_bytes`` always stay responses, and so do records
    without an id. A null payload is empty. Repeated rows are treated alike.
    Payloads of any length are hashed whole. Other columns are not kept.
    """
    given = records.select("id", "uri", F.coalesce(F.col("payload").cast("binary"), F.lit(b"")).alias("payload"))
    given = given.withColumns({"payload_bytes": F.octet_length("payload").cast("long"), "digest": F.sha2("payload", 256)})
    headers = given.select("id", "digest", "payload_bytes").where(F.col("payload_bytes") >= min_bytes)
    first = given.where(F.col("id").isNotNull() & (F.col("payload_bytes") >= min_bytes)).groupBy("digest").agg(F.min(F.struct("id", "uri")).alias("first"))
    revisits = join_spread(headers, first, ["digest"]).where("id > first.id").select("id", "digest", F.col("first.id").alias("refers_to"), F.col("first.uri").alias("refers_to_uri")).distinct()
    return given.join(revisits, ["id", "digest"], "left")


def _record(id: Column, uri: Column, payload: Column, size: Column, digest: Column, refers_to: Column, refers_to_uri: Column, date: str) -> Column:
    urn = lambda x: F.concat(F.lit(ID_PREFIX), F.coalesce(x.cast("string"), F.lit("")), F.lit(ID_SUFFIX))
    header = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))
    # A line break inside a URI would end its header.
    one_line = lambda x: F.regexp_replace(x, r"[\r\n]+", "%0A")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), size.cast("string"), F.lit(TERMINATOR))
    block = F.when(refers_to.isNull(), F.concat(http, payload.cast("string"))).otherwise(http)
    return let(
        block,
        lambda b: F.concat(
            F.lit("WARC/1.1\r\n"),
            header("WARC-Type", F.when(refers_to.isNull(), "response").otherwise("revisit")),
            header("WARC-Record-ID", urn(id)),
            header("WARC-Date", F.lit(date)),
            header("WARC-Target-URI", one_line(uri)),
            header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), digest)),
            F.when(refers_to.isNull(), "").otherwise(
                F.concat(header("WARC-Profile", F.lit(PROFILE)), header("WARC-Refers-To", urn(refers_to)), header("WARC-Refers-To-Target-URI", one_line(refers_to_uri)), header("WARC-Refers-To-Date", F.lit(date)))
            ),
            F.lit("Content-Type: application/http;msgtype=response\r\nContent-Length: "),
            F.octet_length(b).cast("string"),
            F.lit(TERMINATOR),
            b,
        ),
    )


def write_archive(resolved: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write what ``resolve_revisits`` gives as archive files under ``path``.

    ``date`` is the time stamp of the fresh headers, given by the caller so that a
    repeated task writes the same bytes.
    """
    record = _record(*(F.col(c) for c in ("id", "uri", "payload", "payload_bytes", "digest", "refers_to", "refers_to_uri")), date)
    _write(resolved.select(record.alias("value")), path)


def _write(records: DataFrame, path: str) -> None:
    records.write.option("lineSep", TERMINATOR).option("compression", "gzip").text(path)


def parse_records(data: bytes) -> Iterator[tuple[bytes, dict[str, str], bytes]]:
    """Each record of one gzipped archive file: its head as it stands, the fields of
    the head (names in lower case), and its block."""
    with gzip.open(io.BytesIO(data)) as f:
        while line := f.readline():
            if not line.strip():
                continue
            head, fields = [line], {}
            while (line := f.readline()).strip():
                head.append(line)
                name, _, value = line.decode("utf-8", "replace").partition(":")
                fields[name.strip().lower()] = value.strip()
            yield b"".join(head).rstrip(b"\r\n"), fields, f.read(int(fields["content-length"]))


def _row(head: bytes, fields: dict[str, str], block: bytes, whole: bool) -> dict:
    kind, is_http = fields["warc-type"], fields.get("content-type", "").lower().startswith("application/http")
    http, end, payload = block.partition(TERMINATOR.encode()) if is_http else (b"", b"", block)
    revisit = kind == "revisit"
    sizes = [int(v) for k, _, v in (h.partition(b":") for h in http.split(b"\r\n")) if k.strip().lower() == b"content-length" and v.strip().isdigit()]
    bare = lambda name: fields.get(name, "").removeprefix(ID_PREFIX).removesuffix(ID_SUFFIX if fields.get(name, "").startswith(ID_PREFIX) else "") or None
    declared = fields.get("warc-payload-digest")
    row = {
        "id": bare("warc-record-id"),
        "uri": fields.get("warc-target-uri"),
        "record_type": kind,
        "refers_to": bare("warc-refers-to"),
        "payload_bytes": next(iter(sizes), None) if revisit else len(payload),
        "digest": declared and declared.removeprefix("sha256:") if revisit else hashlib.sha256(payload).hexdigest(),
    }
    if whole:
        row |= {"payload": None if revisit else payload, "head": head, "http_head": block if revisit else http + end, "is_http": is_http}
        row |= {"record_id": fields.get("warc-record-id"), "date": fields.get("warc-date"), "declared": declared, "refers_to_id": fields.get("warc-refers-to")}
    return row


_COLUMNS = {"id": "string", "uri": "string", "record_type": "string", "refers_to": "string", "payload_bytes": "bigint", "digest": "string", "payload": "binary"}
_WHOLE = {"head": "binary", "http_head": "binary", "is_http": "boolean", "record_id": "string", "date": "string", "declared": "string", "refers_to_id": "string"}
_ARROW = {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_()}


def _read(spark: SparkSession, path: str, columns: dict[str, str], whole: bool) -> DataFrame:
    ship_package(spark)
    kind = pa.schema([(c, _ARROW[t]) for c, t in columns.items()])

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for batch in batches:
            for data in batch.column(0):
                for head, fields, block in parse_records(data.as_py()):
                    rows.append(_row(head, fields, block, whole))
                    held += 500 + (len(block) if whole else 0)
                    if held >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, kind)
                        rows, held = [], 0
        yield pa.RecordBatch.from_pylist(rows, kind)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    return files.mapInArrow(records, ", ".join(f"{c} {t}" for c, t in columns.items()))


def read_archive(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """The records of the archive files under ``path``: ``id, uri, record_type,
    refers_to, payload_bytes, digest, payload``.

    The payload is what follows the HTTP headers, or the whole block of a record
    without such. Sizes and digests are taken from the payloads as read; those of
    revisits, which have none, from their headers, and are null where these don't
    give them. ``payload`` is null for revisits and without ``with_payload``. A
    file is read by one task and may have up to 2 GB.
    """
    return _read(spark, path, _COLUMNS, with_payload)


def _refer_to_kept(heads: DataFrame, min_bytes: int) -> DataFrame:
    """``record_id, digest, kept`` for the records whose head must change: responses that
    repeat another one, and revisits that refer to a response that isn't kept."""
    responses = heads.where("record_type = 'response' and is_http and record_id is not null").where(F.col("payload_bytes") >= min_bytes)
    kept = responses.groupBy("digest").agg(F.min(F.struct("record_id", "uri", "date")).alias("kept"))
    # Older revisits may name the payload by the digest that its first response declares.
    declared = responses.where("declared is not null").select("digest", "declared").distinct().join(kept, "digest").select(F.col("declared").alias("digest"), "kept")
    names = kept.unionByName(declared).groupBy("digest").agg(F.min("kept").alias("kept"))
    repeats = join_spread(responses.select("record_id", "digest"), names, ["digest"]).where("record_id > kept.record_id")
    revisits = heads.where("record_type = 'revisit'").select("record_id", "digest", "refers_to_id")
    moved = join_spread(revisits, names, ["digest"]).where("not refers_to_id <=> kept.record_id").drop("refers_to_id")
    return repeats.unionByName(moved).distinct()


def deduplicate_archive(spark: SparkSession, source: str, target: str, min_bytes: int = 100) -> None:
    """Write the archive under ``source`` again with every repeated payload once.

    Of the responses with equal payloads of at least ``min_bytes``, that with the smallest record id (as
    text) is kept, and the others become revisits with their HTTP headers. Revisits already
    there refer to the kept response of their digest, or stay as they are if there is
    none. All other records are written as they were read.
    """
    heads = _read(spark, source, {c: t for c, t in (_COLUMNS | _WHOLE).items() if c not in ("payload", "head", "http_head")}, whole=True)
    changed = _refer_to_kept(heads, min_bytes)
    old = _read(spark, source, _COLUMNS | _WHOLE, whole=True).join(changed, ["record_id", "digest"], "left")
    text = lambda c: F.col(c).cast("string")
    name = lambda line: F.lower(F.trim(F.substring_index(line, ":", 1)))
    field = lambda name, value: F.concat(F.lit(f"{name}: "), value)
    fresh = F.array(
        F.lit("WARC-Type: revisit"),
        field("WARC-Payload-Digest", F.when(F.col("digest").contains(":"), F.col("digest")).otherwise(F.concat(F.lit("sha256:"), "digest"))),
        field("WARC-Profile", F.lit(PROFILE)),
        field("WARC-Refers-To", F.col("kept.record_id")),
        field("WARC-Refers-To-Target-URI", F.col("kept.uri")),
        field("WARC-Refers-To-Date", F.col("kept.date")),
        field("Content-Length", F.octet_length("http_head").cast("string")),
    )
    head = F.array_join(F.concat(F.filter(F.split(text("head"), "\r\n"), lambda line: ~name(line).isin(*REPLACED)), fresh), "\r\n")
    as_read = F.concat(text("head"), F.lit(TERMINATOR), text("http_head"), F.coalesce(text("payload"), F.lit("")))
    _write(old.select(F.when(F.col("kept").isNull(), as_read).otherwise(F.concat(head, F.lit(TERMINATOR), text("http_head"))).alias("value")), target)
