import gzip
import hashlib
import io

from tourwise.llm import warc

PAGES = [(1, "http://a/", "<p>short</p>"), (2, None, None), (3, "http://b/x y\r\nz", "<p>é</p>\r\n\r\nWARC/1.1\r\n" + "long " * 40), (5, "http://c/", "same " * 50), (4, "http://d/", "same " * 50),
         (9, "", "same " * 50), (6, "http://e/", "<p>short</p>"), (7, "u", ""), (8, "u", "x" * 300_000), (None, "http://null/", "no id")]


def test_captures_come_back_as_written(spark, tmp_path):
    warc.write_captures(spark.createDataFrame(PAGES, "page_id long, url string, html string"), str(tmp_path / "w"))
    found = {row.capture_id.split(":")[2]: row for row in warc.assemble(warc.read_records(spark, str(tmp_path / "w"))).collect()}
    assert len(found) == len(PAGES)
    for page, url, html in PAGES:
        row, payload = found[str(page).replace("None", "null")], (html or "").encode()
        assert row.response.payload_digest == hashlib.sha256(payload).hexdigest()
        assert row.metadata.fields["payload-length"] == str(len(payload))
        assert row.request.concurrent_to == row.capture_id
        if page in (5, 9):
            assert row.response.record_type == "revisit" and row.response.refers_to == "<urn:capture:4:response>" and row.response.payload is None
        else:
            assert row.response.record_type == "response" and row.response.payload == payload


def test_records_of_other_writers():
    """One gzip member per record, folded and repeated headers, and an end in mid-record."""
    record = lambda kind, block, length=None: (f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:uuid:{kind}>\r\nX-Long: a\r\n b\r\nContent-Length: {length or len(block)}\r\n\r\n").encode() + block + b"\r\n\r\n"
    data = b"".join(map(gzip.compress, [record("warcinfo", b"software: x"), record("resource", b"\r\n\r\nbody"), record("metadata", b"cut", 100)]))
    found = list(warc.records_of(gzip.open(io.BytesIO(data))))
    assert [(r["record_type"], r["payload"]) for r in found] == [("warcinfo", b"software: x"), ("resource", b"\r\n\r\nbody")]


def test_captures_without_request_or_metadata(spark, tmp_path):
    pages = spark.createDataFrame(PAGES[:2], "page_id long, url string, html string")
    warc.write_captures(pages, str(tmp_path / "w"))
    records = warc.read_records(spark, str(tmp_path / "w"))
    alone = warc.assemble(records.where("record_type = 'response'"), payloads=False).collect()
    assert len(alone) == 2 and all(r.request is None and r.metadata is None for r in alone)
    warc.write_captures(pages.limit(0), str(tmp_path / "none"))
    assert warc.assemble(warc.read_records(spark, str(tmp_path / "none"))).count() == 0
