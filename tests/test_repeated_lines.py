"""Copies of a log line are dropped after lines are dealt out, so no task holds a whole piece of a file in memory."""

import re

import pytest

from playmart.operators import staging
from playmart.plans import activity, reports
from playmart.plans.base import Load


def combined_before_exchange(df):
    """The aggregations between the log's scan and the first exchange above it."""
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    depth = [re.search(r"[A-Za-z(*]", x).start() if re.search(r"[A-Za-z(*]", x) else 0 for x in lines]
    found, scans = [], [i for i, x in enumerate(lines) if "Scan parquet" in x and "log_file" in x]
    assert scans
    for at in scans:
        while depth[at] and "Exchange" not in lines[at]:
            found += [lines[at]] if "Aggregate" in lines[at] else []
            at = max(i for i in range(at) if depth[i] < depth[at])
    return found


def test_plays_are_dealt_out_before_equal_ones_are_dropped(spark, tiny):
    assert not combined_before_exchange(reports.different_plays(Load(spark, tiny)))


def test_a_line_delivered_twice_gets_one_id(spark):
    """The log lines are made up."""
    lines = [("a", 1, 5000), ("a", 2, 4000), ("a", 1, 5000), ("b", 1, 5500)]
    found = staging.with_event_ids(spark.createDataFrame(lines, "log_file string, line_no long, ts long"), seed=3)
    assert sorted((r.id, r.log_file, r.line_no) for r in found.collect()) == [(3, "a", 2), (4, "a", 1), (5, "b", 1)]


def test_only_columns_in_use_are_exchanged(spark, tiny):
    plan = activity.sample_plays(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    exchanged = plan.split("Exchange hashpartitioning(log_file")[1].splitlines()[1]
    assert "song#" in exchanged and "userAgent#" not in exchanged
