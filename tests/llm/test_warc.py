import glob
import hashlib

from panelspark.llm import warc as W


def test_round_trip(spark, tmp_path):
    body = lambda i: f"<html>{'ü' * 40}<p>page {i} " + "text of the page " * (i % 30) + "</p></html>"
    pages = {i: body(i) for i in range(400)} | {i: body(7) for i in range(1000, 1100)} | {2000: None, 2001: "", 2002: "short", 2003: "short", 2004: "x" * 300_000}
    rows = [(i, f"http://a.test/{i}" if i % 3 else None, h, None) for i, h in pages.items()] + [(None, "bad\nurl", body(7), None), (5, "http://a.test/5", body(5), None)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, refers_to string")
    W.write_archives(table.repartition(3), str(tmp_path / "out"))
    got = [tuple(r) for r in W.read_archives(spark, str(tmp_path / "out")).collect()]
    want = []
    for i, _, html, _ in rows:
        data = (html or "").encode()
        first = 7 if i != 7 and html == body(7) else None
        want.append((i, len(data), hashlib.sha256(data).hexdigest(), "revisit" if first else "response", first))
    assert sorted(map(str, got)) == sorted(map(str, want))
    content = {}
    for file in glob.glob(f"{tmp_path}/out/part-*"):
        for headers, block in W.read_records(open(file, "rb").read()):
            content[headers["WARC-Record-ID"]] = block.partition(b"\r\n\r\n")[2].decode()
    assert content["<urn:page:33>"] == pages[33] and content["<urn:page:1005>"] == ""


def test_few_and_no_records(spark, tmp_path):
    table = spark.createDataFrame([(1, "http://a.test", "<p>one</p>")], "page_id long, url string, html string")
    W.write_archives(table, str(tmp_path / "one"))
    assert W.read_archives(spark, str(tmp_path / "one")).count() == 1
    W.write_archives(table.limit(0), str(tmp_path / "none"))
    assert W.read_archives(spark, str(tmp_path / "none")).count() == 0
