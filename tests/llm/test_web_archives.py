"""ARC files built by hand: both versions, gzip, odd header lines and cut-off records."""

import gzip

from leadlens.llm import web_archives
from leadlens.session import scratch_path

ABOUT_1 = b"1 0 Crawl\nURL IP-address Archive-date Content-type Archive-length\n\n"
ABOUT_2 = b"2 0 Crawl\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n\n"


def arc(version: int, records: list[tuple[str, str, bytes]]) -> bytes:
    about, more = (ABOUT_1, "") if version == 1 else (ABOUT_2, " 200 - - 0 a.arc")
    out = f"filedesc://a.arc 0.0.0.0 19970101000000 text/plain{more} {len(about)}\n".encode() + about
    for uri, date, block in records:
        out += f"{uri} 192.0.2.1 {date} text/html{more} {len(block)}\n".encode() + block + b"\n"
    return out


def http(body: bytes) -> bytes:
    return b"HTTP/1.0 200 OK\r\nServer: x\r\n\r\n" + body


def test_both_versions_become_warc_and_read_back(spark):
    tricky = "é\r\n\r\nWARC/1.1\r\n\nhttp://x/ 1.1.1.1 19990101000000 text/html 5\n".encode() + b"\xff\x00"
    files = [
        ("one", arc(1, [("http://a/1", "19970203040506", http(b"same")), ("http://a/with space", "199702030405", http(b"")), ("dns:a", "bad", b"a 1.2.3.4")])),
        ("two", gzip.compress(arc(2, [("http://a/2", "19960203040506", http(b"same")), ("http://a/3", "19970203040506", http(tricky))])) + gzip.compress(b"not a header\nhttp://a/4 - 19980101000000 text/html 200 - - 0 a.arc 99\nshort")),
        ("none", b""), ("null", None),
    ]
    archives = spark.createDataFrame([(*f, "x") for f in files], "path string, content binary, payload string")
    path = scratch_path(spark, "warc-test")
    web_archives.write_warc(web_archives.with_revisits(archives), path)
    found = {r.target_uri: r for r in web_archives.read_warc(spark, path).collect()}
    assert sorted(found) == ["dns:a", "http://a/1", "http://a/2", "http://a/3", "http://a/4", "http://a/with space"]
    assert bytes(found["http://a/3"].payload) == tricky
    first, later = found["http://a/2"], found["http://a/1"]
    assert (first.type, later.type, later.refers_to_uri, later.payload_bytes, bytes(later.payload)) == ("response", "revisit", "http://a/2", 4, b"")
    assert later.payload_digest == first.payload_digest == web_archives.digest(b"same")
    assert (found["http://a/with space"].date, found["http://a/with space"].payload_bytes) == ("1997-02-03T04:05:00Z", 0)
    assert (found["dns:a"].type, found["dns:a"].date) == ("resource", "1970-01-01T00:00:00Z")
    assert found["http://a/4"].truncated and not first.truncated


def test_no_archives(spark):
    none = spark.createDataFrame([], "path string, content binary")
    assert web_archives.with_revisits(none).count() == 0
