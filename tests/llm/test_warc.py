import base64
import gzip
import hashlib

from pyspark.sql import functions as F

from fraudlens.llm import warc
from fraudlens.llm.storage import open_file

PAGES = [(3, "http://a/3", "same"), (1, "http://a/1\n", "same"), (2, None, None), (5, "u", ""), (7, "é", "<p>é\r\n\r\n</p>" * 9000),
         (None, "n", "same"), (9, "x", "only"), (9, "x", "only"), (None, "y", "no id"), (None, "y", "no id"), (8, "z", "WARC/1.1\r\n\r\n")]


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def archive(spark, tmp_path, **more):
    folder = str(tmp_path / "archive")
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").withColumn("record_type", F.lit(1)).repartition(3)
    warc.archive_pages(pages, folder, **more)
    return folder


def test_round_trip(spark, tmp_path):
    got = [tuple(r) for r in warc.read_pages(spark, archive(spark, tmp_path)).collect()]
    want = []
    for page, _, html in PAGES:
        first = min((p for p, _, h in PAGES if (h or "") == (html or "") and p is not None), default=None)
        refers = None if first == page else first
        want.append((page, len((html or "").encode()), digest(html), "response" if refers is None else "revisit", refers))
    assert sorted(got, key=str) == sorted(want, key=str)


def test_small_payloads_stay_whole(spark, tmp_path):
    got = warc.read_pages(spark, archive(spark, tmp_path, least_revisit_bytes=5)).collect()
    assert {r.record_type for r in got} == {"response"}


def test_filters_reach_the_reader(spark, tmp_path):
    folder = archive(spark, tmp_path)
    pages = spark.read.format("warc").load(folder)
    revisits = pages.where("record_type = 'revisit'")
    assert "Filter" not in revisits._jdf.queryExecution().executedPlan().toString().replace("Filters", "")
    assert revisits.where("payload is null").count() == revisits.count() == 3
    assert {r.payload.decode() for r in pages.where("url like 'http%' and payload is not null").collect()} == {"same"}
    assert pages.where(F.col("url").isin("é", "x")).count() == 3


def test_any_gzip_reader_can_unpack(spark, tmp_path):
    folder = tmp_path / "archive"
    archive(spark, tmp_path)
    text = b"".join(gzip.decompress(open_file(str(f)).read()) for f in folder.glob("*.warc.gz"))
    assert text.count(b"WARC-Record-ID") == len(PAGES) and text.startswith(b"WARC/1.1\r\n")


def test_empty_table(spark, tmp_path):
    folder = str(tmp_path / "none")
    warc.archive_pages(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert warc.read_pages(spark, folder).collect() == []
