"""The weekly funnel, compared with a search through every series of events. The events are made up for the test."""

import random
from datetime import date, timedelta

from playmart.plans.funnels import UPGRADE_PAGES, WEEK_MS, weekly_funnel

MONDAY = 1_546_214_400_000  # 2018-12-31


def plain_funnel(events):
    reached = {}
    for user, start, page in events:
        if None in (user, start) or page != UPGRADE_PAGES[0]:
            continue
        week, ends = date(2018, 12, 31) + timedelta(weeks=(start - MONDAY) // WEEK_MS), {start}
        for step, name in enumerate(UPGRADE_PAGES):
            if step:
                ends = {t for u, t, p in events if u == user and p == name and t is not None and t <= start + WEEK_MS and any(t > e for e in ends)}
            reached.setdefault((week, step + 1), set()).update({user} if ends else ())
    return {(w, s, UPGRADE_PAGES[s - 1], len(users), len(users) / len(reached[w, 1])) for (w, s), users in reached.items()}


def test_funnel_equals_a_search_of_all_series(spark):
    rng = random.Random(11)
    events = [(rng.randrange(60), MONDAY + rng.randrange(-20, 40) * WEEK_MS // 10, rng.choice([*UPGRADE_PAGES, "Home"])) for _ in range(260)]
    # Exactly seven days, a millisecond more, and equal times.
    for user, gaps in ((100, (5, WEEK_MS)), (101, (5, WEEK_MS + 1)), (102, (0, 5)), (103, (5, 5))):
        events += [(user, MONDAY + gap, page) for gap, page in zip((0, *gaps), UPGRADE_PAGES)]
    events += [(None, MONDAY, "Roll Advert"), (7, None, "Upgrade"), (7, MONDAY, None), events[0]]
    found = [tuple(r) for r in weekly_funnel(spark.createDataFrame(events, "userId int, ts long, page string"), UPGRADE_PAGES).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_funnel(events)
    assert any(0 < n for _, step, _, n, _ in found if step == 3)
