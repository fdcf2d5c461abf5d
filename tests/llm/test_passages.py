"""Removal of repeated passages, against a plain set of all strings seen. All texts are made up for the tests."""

import random

import pytest

from playmart.llm import passages
from playmart.session import new_run_dir


def text(seed, n):
    draw = random.Random(seed)
    return "".join(draw.choice("abcdefgh é") for _ in range(n))


COMMON = text("common", 240)
LINE = text("line", 101)
TEXTS = [
    text(1, 500),
    text(2, 300) + COMMON + text(3, 200),
    COMMON[20:200],
    text(4, 77) + COMMON + text(5, 50) + COMMON[:150],
    text(1, 500),
    text(1, 250) + "x" + text(1, 500)[251:],
    "a" * 2000,
    "b" + "a" * 150,
    "ab" * 300,
    *(text(100 + i, 40 + i) + LINE + text(200 + i, 60) for i in range(40)),
    text(6, 99),
    text(6, 99),
    text(7, 100),
    text(7, 100),
    "",
    None,
    text(8, 9000),
    "z" + text(8, 9000)[3000:8000],
]


def plain(texts):
    """Removed places of each text: those under a string of 100 bytes seen before."""
    seen, found = set(), []
    for x in texts:
        data = (x or "").encode()
        gone = set()
        for at in range(len(data) - 99):
            part = data[at : at + 100]
            if part in seen:
                gone.update(range(at, at + 100))
            seen.add(part)
        found.append((gone, bytes(b for i, b in enumerate(data) if i not in gone)))
    return found


@pytest.mark.parametrize("part, per_bucket", [(passages.PART, passages.SUFFIXES_PER_BUCKET), (1000, 50)])
def test_equals_all_strings_seen(spark, tmp_path, monkeypatch, part, per_bucket):
    """Also with long texts hashed in parts, and with equal suffixes spread over many buckets."""
    monkeypatch.setattr(passages, "PART", part)
    monkeypatch.setattr(passages, "SUFFIXES_PER_BUCKET", per_bucket)
    folder = new_run_dir(spark, "test-passages")
    rows = [(3 * i, x, "clash", 7) for i, x in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, id string, place int").repartition(4).write.parquet(folder)
    found = {x["id"]: x for x in passages.remove_repeats(spark.read.parquet(folder)).collect()}
    assert len(found) == len(TEXTS)
    for i, (gone, kept) in enumerate(plain(TEXTS)):
        x = found[3 * i]
        assert {at for span in x["removed"] for at in range(span["start"], span["end"])} == gone, i
        assert bytes(x["kept"]) == kept and x["n_bytes"] == len((TEXTS[i] or "").encode())


def test_missing_and_repeated_identifiers(spark):
    folder = new_run_dir(spark, "test-passages")
    rows = [(None, text(1, 300)), (5, text(1, 300)), (5, text(2, 300)), (5, text(2, 300))]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(folder)
    found = [(x["id"], len(x["kept"])) for x in passages.remove_repeats(spark.read.parquet(folder)).collect()]
    n = [len(text(i, 300).encode()) for i in (1, 2)]
    assert sorted(found, key=str) == sorted([(None, n[0]), (5, 0), (5, 0), (5, n[1])], key=str)


def test_empty_table(spark):
    folder = new_run_dir(spark, "test-passages")
    spark.createDataFrame([], "doc_id long, text string").write.parquet(folder)
    assert passages.remove_repeats(spark.read.parquet(folder)).collect() == []


def test_order_by_several_keys():
    import numpy as np

    keys = [np.random.default_rng(i).integers(0, 4, 500) for i in range(5)]
    order = passages.sorted_order(keys)
    rows = list(zip(*(x.tolist() for x in keys)))
    assert [rows[i] for i in order] == sorted(rows)
