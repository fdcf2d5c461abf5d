"""Accounts with sessions at the same time, compared with a look at every moment. The plays are made up for the test."""

import random

from playmart.plans.shared_accounts import shared_accounts

START = 1_546_214_400_000


def plain_version(plays):
    """Every length is a whole number of minutes, so each minute is looked at."""
    playing = {}
    for user, session, ts, length in plays:
        if user is not None and ts is not None and length and length > 0:
            for minute in range(int(length) // 60):
                playing.setdefault((user, ts + minute * 60_000), set()).add(session)
    shared = {}
    for (user, ts), sessions in playing.items():
        if len(sessions) > 1:
            shared.setdefault(user, []).append((ts, len(sessions)))
    return {(u, 60.0 * len(x), max(n for _, n in x), min(ts for ts, _ in x)) for u, x in shared.items()}


def test_shared_times_equal_a_look_at_every_minute(spark):
    rng = random.Random(2)
    plays = [
        (rng.randrange(25), rng.choice([1, 2, 3, 4, None]), START + rng.randrange(150) * 60_000, 60.0 * rng.randrange(0, 90 if i % 9 == 0 else 6))
        for i in range(300)
    ]
    # Sessions that follow each other without a gap, and plays that can't be placed.
    plays += [(50, 1, START, 60.0), (50, 2, START + 60_000, 60.0), (None, 1, START, 60.0), (None, 2, START, 60.0), (51, 1, None, 60.0), (51, 2, START, None)]
    found = [tuple(r) for r in shared_accounts(spark.createDataFrame(plays, "userId int, sessionId long, ts long, length double")).collect()]
    expected = plain_version(plays)
    assert len(found) == len(expected) > 5 and set(found) == expected
    assert max(n for _, _, n, _ in found) > 2


def test_parts_of_a_second_count(spark):
    plays = [(1, 1, START, 10.12345), (1, 2, START + 10_000, 5.0)]
    found = shared_accounts(spark.createDataFrame(plays, "userId int, sessionId long, ts long, length double")).collect()
    assert [tuple(r) for r in found] == [(1, 0.12345, 2, START + 10_000)]
