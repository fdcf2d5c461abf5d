"""Dense ids and per-listener timelines against brute-force versions on made-up rows."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from playmart.operators.identity import assign_identity
from playmart.operators.timelines import next_value, previous_value


def _rows(seed=5, n=400):
    rnd = random.Random(seed)
    # A heavy listener (id 1) holds about a third of the rows; ties in ts are broken by line.
    return [
        (1 if rnd.random() < 0.33 else rnd.randrange(2, 20), rnd.randrange(0, 3 * 86_400_000, 997), i,
         rnd.choice(["free", "paid", "free"]))
        for i in range(n)
    ]


def test_ids_equal_global_rank_on_any_partitioning(spark):
    rows = _rows()
    want = {r[2]: i for i, r in enumerate(sorted(rows, key=lambda r: (r[1], r[2])))}
    for parts in (1, 7):
        df = spark.createDataFrame(rows, "user long, ts long, line long, level string").repartition(parts)
        ided = assign_identity(df, "id", [F.col("ts"), F.col("line")], F.floor(F.col("ts") / 1000), F.floor(F.col("ts") / 86_400_000), seed=10)
        got = {r.line: r.id for r in ided.collect()}
        assert got == {k: v + 10 for k, v in want.items()}


def test_previous_and_next_equal_plain_window(spark):
    rows = _rows(seed=9)
    df = spark.createDataFrame(rows, "user long, ts long, line long, level string").repartition(5)
    w = Window.partitionBy("user").orderBy("ts", "line")
    want = {r.line: (r.p, r.n) for r in df.select("line", F.lag("level").over(w).alias("p"), F.lead("level").over(w).alias("n")).collect()}
    prev = {r.line: r.prev_level for r in previous_value(df, "user", ["ts", "line"], "level").collect()}
    nxt = {r.line: r.next_level for r in next_value(df, "user", ["ts", "line"], "level").collect()}
    assert prev == {k: v[0] for k, v in want.items()}
    assert nxt == {k: v[1] for k, v in want.items()}
