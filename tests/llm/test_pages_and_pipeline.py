"""Web archives, and the pipeline from documents to sequences. All content is made up for the tests."""

import gzip

import pytest

import corpus_pipeline
from playmart.llm import warc
from playmart.session import new_run_dir


def test_archives_give_back_selected_pages(spark):
    pages = [(5, "http://a/5", "<p>same</p>"), (2, "http://a/2", "<p>same</p>"), (3, "http://b\r\nX: y", "é" * 5000)]
    pages += [(4, None, None), (6, "u", ""), (None, "u", "alone"), (7, "u", "a\r\n\r\nWARC/1.1\r\n")]
    rows = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    index = warc.write_archives(rows, new_run_dir(spark, "test-warc"))
    found = {x["id"]: x for x in warc.read_records(index).collect()}
    assert len(found) == len(pages)
    for key, url, html in pages:
        data = (html or "").encode()
        x = found[key]
        assert (x["payload_bytes"], x["payload_digest"]) == (len(data), warc.payload_digest(data))
        first = {5: 2, 6: 4}.get(key)
        assert (x["record_type"], x["refers_to"]) == (("revisit", first) if first else ("response", None))
        assert first or bytes(x["payload"]) == data
    one = warc.read_records(index.where("url = 'http://a/2'")).collect()
    assert [x["id"] for x in one] == [2]


def test_records_are_read_in_few_ranges():
    rows = [{"file": f, "offset": i * 10, "length": 10} for f in "ab" for i in (0, 1, 2, 50)]
    runs = [[(x["file"], x["offset"]) for x in run] for run in warc.ranges(rows, gap=100, most=1000)]
    assert [len(x) for x in runs] == [3, 1, 3, 1]


def test_damage_is_noticed():
    data = warc.record(1, "u", b"payload", warc.payload_digest(b"other"), None, False)
    assert gzip.decompress(data).startswith(b"WARC/1.1\r\n")
    with pytest.raises(ValueError):
        warc.parse(data)


def test_pipeline_keeps_columns_and_clean_documents(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    columns, before = docs.columns, docs.count()
    folder = new_run_dir(spark, "test-corpus")
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, tiny).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
        if number < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == columns and 0.8 * before < docs.count() <= before
    assert docs.select("doc_id").distinct().count() > 0.8 * before
