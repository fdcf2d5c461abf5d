"""How many listeners go through a series of pages in order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.plans.base import Load

UPGRADE_PAGES = ["Roll Advert", "Upgrade", "Submit Upgrade"]
WEEK_MS = 7 * 86_400_000
# The epoch began on a Thursday, three days after a Monday.
MONDAY_MS = 3 * 86_400_000


def weekly_funnel(events: DataFrame, pages: list[str]) -> DataFrame:
    """Per week (from Monday, UTC) and page, the listeners who came that far from a first page in that week.

    ``events`` has userId, ts (epoch milliseconds) and page; rows without one of them don't count.
    Pages must follow at strictly later times, the last within seven days of the first. A week
    is searched together with the next one, so a task never orders a listener's whole history.
    """
    week = F.floor((F.col("ts") + MONDAY_MS) / WEEK_MS).alias("own_week")
    steps = events.where(F.col("page").isin(pages)).select("userId", "ts", "page", week).dropna().distinct()
    steps = steps.select("*", F.explode(F.array(F.col("own_week"), F.col("own_week") - 1)).alias("week"))
    later = Window.partitionBy("userId", "week").orderBy("ts").rangeBetween(1, WEEK_MS)

    # From the last page back: when a row's page starts the rest of the series, the earliest end of each length.
    ends: dict[int, str] = {}
    for at in range(len(pages) - 1, 0, -1):
        here = F.col("page") == pages[at]
        found = {f"_{at}_{n}": F.min(F.when(here, F.col(column))).over(later) for n, column in ends.items()}
        found[f"_{at}_{at}"] = F.min(F.when(here, F.col("ts"))).over(later)
        steps = steps.withColumns(found)
        ends = {n: f"_{at}_{n}" for n in [*ends, at]}
    first = steps.where((F.col("page") == pages[0]) & (F.col("week") == F.col("own_week")))
    reached = [F.lit(True)] + [F.coalesce(F.col(ends[n]) <= F.col("ts") + WEEK_MS, F.lit(False)) for n in range(1, len(pages))]
    listeners = first.groupBy("week", "userId").agg(*[F.max(r).alias(f"reached_{n}") for n, r in enumerate(reached)])

    counts = listeners.groupBy("week").agg(*[F.count_if(f"reached_{n}").alias(f"n_{n}") for n in range(len(pages))])
    rows = F.array(*[F.struct(F.lit(n + 1).alias("step"), F.lit(p).alias("page"), F.col(f"n_{n}").alias("n_listeners")) for n, p in enumerate(pages)])
    monday = F.date_add(F.lit("1970-01-01").cast("date"), (F.col("week") * 7 - 3).cast("int"))
    return counts.select(monday.alias("week_start"), "n_0", F.inline(rows)).select(
        "week_start", "step", "page", "n_listeners", (F.col("n_listeners") / F.col("n_0")).alias("share")
    )


def upgrade_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """From an advert to the upgrade page and on to submitting the upgrade."""
    return weekly_funnel(Load(spark, source_dir).admitted, UPGRADE_PAGES)
