import hashlib
import os

from rivulet.llm import archives


def test_pages_come_back_from_the_archives(spark, data_root):
    base = os.path.join(data_root, "odd")
    pages = spark.read.parquet(f"{base}/pages.parquet").collect()
    first = {}
    for p in pages:
        html = (p.html or "").encode()
        if len(html) >= 100:
            first[html] = min(first.get(html, p.page_id), p.page_id)
    want = set()
    for p in pages:
        html = (p.html or "").encode()
        original = first.get(html, p.page_id)
        want.add((p.page_id, len(html), hashlib.sha256(html).hexdigest(),
                  "response" if original == p.page_id else "revisit", None if original == p.page_id else original))
    got = archives.archived_pages(spark, base).collect()
    assert len(got) == len(pages) and {tuple(r) for r in got} == want


def test_copies_short_and_odd_payloads(spark, tmp_path):
    long = "é\r\n\r\nWARC/1.1\r\n" * 40
    rows = [(5, "http://a b\n/", long, 1), (2, None, long, 1), (2, None, long, 1), (9, "x", "short", 1), (8, "x", "short", 1),
            (7, "x", None, 1), (None, "x", "", 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest int")
    archives.write_archives(pages, f"{tmp_path}/a")
    got = archives.read_archives(spark, f"{tmp_path}/a").collect()
    assert sorted((r.record_id, r.type, bytes(r.payload).decode() if r.payload is not None else None, r.refers_to) for r in got) == sorted([
        ("<urn:page:5>", "revisit", None, "<urn:page:2>"), ("<urn:page:2>", "response", long, None),
        ("<urn:page:2>", "response", long, None), ("<urn:page:9>", "response", "short", None),
        ("<urn:page:8>", "response", "short", None), ("<urn:page:7>", "response", "", None),
        ("<urn:page:None>", "response", "", None)])
    archives.write_archives(pages.limit(0), f"{tmp_path}/b")
    assert archives.read_archives(spark, f"{tmp_path}/b").collect() == []


def test_archives_carry_their_dictionary():
    records = [archives._record({"id": i, "url": "u", "payload": f"<p>{i}</p>".encode() * 30, "digest": "d",
                                 "refers_to": None}, "1970-01-01T00:00:00Z") for i in range(400)]
    frames = list(archives._compressed(iter(records)))
    assert len(frames) == 401 and frames[0][:4] == b"\x5d\x2a\x4d\x18"
    assert sum(map(len, frames[1:])) < 0.4 * sum(len(next(iter([*archives._compressed(iter([r]))]))) for r in records)
    back = list(archives.parse_archive(archives.EMPTY_FRAME.encode().join(frames)))
    assert [r["payload"] for r in back] == [f"<p>{i}</p>".encode() * 30 for i in range(400)]
