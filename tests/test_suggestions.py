"""Similar titles and recommended songs, compared with plain versions that look at every pair.

Titles and plays are made up for the test.
"""

import random

from playmart.operators.similar_text import closest_texts


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def misspell(rng, text, n):
    for _ in range(n):
        at = rng.randrange(len(text) + 1)
        text = text[:at] + rng.choice(["", "a", "é", "🎵"]) + text[at + rng.randrange(2):]
    return text


def test_closest_texts_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    known = ["".join(rng.choice("ab é") for _ in range(rng.randrange(1, 14))) for _ in range(150)]
    known += [f"{x} (live version)" for x in known[:50]] + ["aaaaaaaa", "", "x" * 3000, "harbor", "harbour"]
    wanted = [misspell(rng, rng.choice(known), rng.randrange(4)) for _ in range(300)] + ["", "abc", "harbo", "baaaaaab", "x" * 2999]
    expected = set()
    for w in set(wanted):
        near = {k: edits(w, k) for k in set(known) if abs(len(w) - len(k)) <= 2 and (len(w) < 100 or k[:1] == "x")}
        least = min(near.values(), default=9)
        if least <= min(2, len(w) // 4):
            expected |= {(w, k, d) for k, d in near.items() if d == least}
    frame = lambda name, texts: spark.createDataFrame([(t,) for t in [*texts, None, texts[0]]], f"{name} string")
    found = [tuple(r) for r in closest_texts(frame("wanted", wanted), frame("known", known)).select("wanted", "known", "distance").collect()]
    assert len(found) == len(set(found)) and set(found) == expected
    assert {d for _, _, d in found} == {0, 1, 2}


def plays(spark):
    """Two circles of listeners, each with songs of its own; listener 99 has played all songs but three."""
    rng = random.Random(3)
    rows = [(u, f"{'AB'[u % 2]}{s:02}") for u in range(40) for s in range(30) if rng.random() < 0.6]
    rows += [(99, f"{c}{s:02}") for c in "AB" for s in range(30) if (c, s) not in (("A", 1), ("A", 2), ("B", 3))]
    return rows + [(None, "A01"), (1, None), rows[0], rows[0]]
