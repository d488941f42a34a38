"""Audits of web archives whose replica was damaged on purpose."""

import gzip
import hashlib

from almanac.llm import warc
from almanac.storage import fresh_folder

PAGES = "page_id bigint, url string, html string, offset int"


def made_up_pages():
    rows = [(i, f"http://example.org/{i}", f"<p>{'é text ' * (i % 50)}\r\n\r\n</p>", 0) for i in range(900)]
    return rows + [(None, None, None, 0), (5, "http://a\r\nb", "", 0), (6, "u", "WARC/1.0\r\n\r\n", 0), (7, "long", "z" * 300_000, 0)]


def hashes(spark, rows):
    folder = fresh_folder(spark, "archive_test")
    warc.write_warc(spark.createDataFrame(rows, PAGES).coalesce(2), f"{folder}/files", 300)
    warc.read_record_hashes(spark, f"{folder}/files").write.parquet(f"{folder}/hashes")
    return spark.read.parquet(f"{folder}/hashes")


def test_records_come_back_whole(spark):
    found = hashes(spark, made_up_pages()).collect()
    assert len(found) == len(made_up_pages())
    one = "WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:5>\r\nWARC-Target-URI: http://a b\r\nContent-Type: text/html\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    assert hashlib.sha256(one.encode()).hexdigest() in {r.sha256 for r in found}
    ends = {}
    for r in sorted(found, key=lambda r: (r.file, r.offset)):
        assert ends.get(r.file, 0) == r.offset
        ends[r.file] = r.offset + r.length


def test_audit_finds_exactly_the_damage(spark):
    first = hashes(spark, made_up_pages())
    assert warc.audit_replicas(first, hashes(spark, made_up_pages())).collect() == []
    damaged = [(i, u, h.replace("</p>", "<!p>") if i in (3, 400, 899) and h else h, o) for i, u, h, o in made_up_pages()]
    found = warc.audit_replicas(first, hashes(spark, damaged)).collect()
    assert {(r.uri, r.status) for r in found} == {(f"http://example.org/{i}", "changed") for i in (3, 400, 899)}


def test_ordinary_archives_packed_record_by_record(spark, tmp_path):
    """Records made up for the test; one byte of the last is damaged on purpose."""
    records = [b"WARC/1.0\r\nWARC-Target-URI: u%d\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n" % i for i in range(3)]
    packed = [gzip.compress(r) for r in records]
    packed[2] = packed[2][:30] + bytes([packed[2][30] ^ 255]) + packed[2][31:]
    (tmp_path / "pages.warc.gz").write_bytes(b"".join(packed))
    (tmp_path / "plain.warc").write_bytes(b"".join(records))
    (tmp_path / "empty.warc").write_bytes(b"")
    found = sorted((r.file, r.offset, r.uri, r.sha256) for r in warc.read_record_hashes(spark, str(tmp_path)).collect())
    whole = [(i * len(records[0]), f"u{i}", hashlib.sha256(r).hexdigest()) for i, r in enumerate(records)]
    assert [f[1:] for f in found if f[0] == "plain.warc"] == whole
    assert [f[1:] for f in found if f[0] == "pages.warc.gz"][:2] == whole[:2]
    assert [f[1:3] for f in found if f[0] == "pages.warc.gz"][2:] == [(2 * len(records[0]), "")]


def test_an_empty_archive(spark):
    none = hashes(spark, [])
    assert none.collect() == [] and warc.audit_replicas(none, none).collect() == []


def test_lost_and_added_records(spark):
    """Table of hashes with rows taken out and put in at the end."""
    first = hashes(spark, made_up_pages())
    last = max(r.offset for r in first.collect())
    short = first.filter(first["offset"] < last)
    assert {r.status for r in warc.audit_replicas(first, short).collect()} == {"missing"}
    assert {r.status for r in warc.audit_replicas(short, first).collect()} == {"added"}
    assert warc.audit_replicas(first.limit(0), first).count() == first.count()
