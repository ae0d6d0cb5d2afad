import gzip
import hashlib

from ledgerspark.llm import warc
from ledgerspark.session import new_work_dir

LONG = "<p>é 😀 payload</p>\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" * 4
SCHEMA = "id bigint, uri string, payload string"


def archived(spark, rows):
    path = new_work_dir(spark, "archive")
    warc.write_archive(warc.resolve_revisits(spark.createDataFrame(rows, SCHEMA)), path)
    return path


def test_round_trip(spark):
    rows = [(5, "http://a/", LONG), (3, "http://b/", LONG), (9, None, LONG), (4, "http://c/\r\nX: y", "short"), (6, "u", "short"), (7, "u", None), (8, "u", "x" * 100), (None, "u", LONG), (3, "http://b/", LONG)]
    found = sorted((r.id or "", r.record_type, r.refers_to, r.payload_bytes, r.digest, r.payload and bytes(r.payload)) for r in warc.read_archive(spark, archived(spark, rows)).collect())
    want = []
    for id, _, payload in rows:
        data = (payload or "").encode()
        again = id in (5, 9)
        want.append((str(id or ""), "revisit" if again else "response", "3" if again else None, len(data), hashlib.sha256(data).hexdigest(), None if again else data or b""))
    assert [tuple(x or None if k == 5 else x for k, x in enumerate(r)) for r in found] == [tuple(x or None if k == 5 else x for k, x in enumerate(r)) for r in sorted(want, key=lambda r: r[:2])]


def test_an_archive_is_deduplicated_and_stays_so(spark):
    path = archived(spark, [(k, "u", LONG + str(k // 3)) for k in range(9)])
    once = new_work_dir(spark, "archive")
    warc.deduplicate_archive(spark, path, once)
    rows = lambda p: sorted((r.id, r.record_type, r.refers_to, r.payload_bytes, r.digest) for r in warc.read_archive(spark, p).collect())
    assert rows(once) == rows(path)
    assert [r[2] for r in rows(path)] == [None, "0", "0", None, "3", "3", None, "6", "6"]


def record(kind, id, block, *fields, content="application/http; msgtype=response"):
    head = ["WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:uuid:{id}>", f"WARC-Date: 2020-01-0{id[-1]}T00:00:00Z", *fields, f"Content-Type: {content}", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode(), block


def test_two_crawls_from_elsewhere_are_merged(spark, tmp_path):
    body = bytes(range(256)) * 2  # no valid UTF-8
    sha1 = "WARC-Payload-Digest: sha1:MADEUPFORTHETEST"
    http = lambda status, payload=b"": f"HTTP/1.1 {status}\r\nContent-Type: text/plain\r\nX-Served-By: a\r\n\r\n".encode() + payload
    first = [
        record("warcinfo", "a1", b"software: made up for the test\r\n", content="application/warc-fields"),
        record("request", "a2", b"GET / HTTP/1.1\r\nHost: a\r\n\r\n", "WARC-Target-URI: http://a/", content="application/http; msgtype=request"),
        record("response", "a3", http("404 Not Found", body), "WARC-Target-URI: http://a/", sha1),
        record("response", "a4", b"20200101000000\na. 300 IN A 127.0.0.1\n" * 9, "WARC-Target-URI: dns:a", content="text/dns"),
    ]
    second = [
        record("response", "b5", http("200 OK", body), "WARC-Target-URI: http://b/", sha1, "WARC-Block-Digest: sha1:OLD"),
        record("revisit", "b6", http("200 OK"), "WARC-Target-URI: http://b/again", sha1, "WARC-Refers-To: <urn:uuid:b5>"),
        record("revisit", "b7", http("200 OK"), "WARC-Target-URI: http://c/", "WARC-Payload-Digest: sha1:ELSEWHERE", "WARC-Refers-To: <urn:uuid:x>"),
    ]
    for name, records in (("first", first), ("second", second)):
        (tmp_path / f"{name}.warc.gz").write_bytes(b"".join(gzip.compress(head + b"\r\n\r\n" + block + b"\r\n\r\n") for head, block in records))
    target = new_work_dir(spark, "archive")
    warc.deduplicate_archive(spark, str(tmp_path), target)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(target).collect()
    found = {fields["warc-record-id"][10:12]: (head, fields, block) for f in files for head, fields, block in warc.parse_records(f.content)}
    assert len(found) == 7
    for head, block in [*first, second[2]]:
        id = head.decode().split("<urn:uuid:")[1][:2]
        assert (found[id][0], found[id][2]) == (head, block)
    for id in ("b5", "b6"):
        _, fields, block = found[id]
        assert block == http("200 OK") and fields["warc-type"] == "revisit" and "warc-block-digest" not in fields
        assert (fields["warc-refers-to"], fields["warc-refers-to-target-uri"], fields["warc-refers-to-date"]) == ("<urn:uuid:a3>", "http://a/", "2020-01-03T00:00:00Z")
    again = new_work_dir(spark, "archive")
    warc.deduplicate_archive(spark, target, again)
    rows = lambda p: sorted(map(str, warc.read_archive(spark, p).collect()))
    assert rows(again) == rows(target)


def test_revisits_name_the_address_of_their_response(spark):
    resolved = warc.resolve_revisits(spark.createDataFrame([(2, "http://b/", LONG), (1, "http://a/", LONG)], SCHEMA))
    assert {(r.id, r.refers_to, r.refers_to_uri) for r in resolved.collect()} == {(1, None, None), (2, 1, "http://a/")}


def test_empty_table(spark):
    assert warc.read_archive(spark, archived(spark, [])).count() == 0
