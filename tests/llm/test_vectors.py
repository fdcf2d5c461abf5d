"""Operators on embeddings, each against a plain version. The vectors are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from playmart.llm import vector_codes, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, vector string, id int"


def table(spark, vectors, labels=None):
    """Rows with columns whose names the operators use themselves."""
    rows = [(i, x, labels[i] if labels else None, "clash", 7) for i, x in enumerate(vectors)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def draw(n, width, seed=1):
    return np.random.default_rng(seed).normal(0, 0.2, (n, width)).astype(np.float32).astype(float).tolist()


ODD = [None, [], [0.5] * 7 + [None], [0.5] * 7 + [float("nan")], [float("-inf")] + [0.5] * 7]


def test_whitened_vectors_equal_a_plain_decomposition(spark):
    # A common vector and a dimension that depends on others.
    vectors = [x[:7] + [x[0] - x[1]] for x in draw(300, 8)] + [[0.25] * 7 + [0.0]] * 200
    rows = table(spark, [*vectors, *ODD])
    fitted = whitening.fit(rows)
    found = {x["id"]: x for x in whitening.whiten(rows, fitted, components=6).collect()}
    assert sorted(found) == list(range(500)) and fitted.n == 500

    x = np.floor(64 * np.array(vectors))
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / 500)
    want = np.abs(centred @ axes[:, ::-1][:, :6] / np.sqrt(values[::-1][:6]))
    assert np.allclose(np.abs([found[i]["whitened"] for i in range(500)]), want, atol=1e-9)
    assert np.allclose(fitted.values[:6], values[::-1][:6])
    whole = x.astype(int).astype(object)
    assert [int(found[i]["deviation"]) for i in range(500)] == ((500 * whole - whole.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert whitening.identity_error(rows, fitted, 6) < 1e-9


def test_sums_beyond_long_integers_stay_exact(spark):
    rows = table(spark, [[4e7, 0.0], [-4e7, 1.0], [4e7, 2.0]])
    fitted = whitening.fit(rows)
    a = 64 * 40_000_000
    far = {x["id"]: int(x["deviation"]) for x in whitening.whiten(rows, fitted).collect()}
    assert far == {0: (3 * a - a) ** 2 + 192**2, 1: (3 * -a - a) ** 2, 2: (3 * a - a) ** 2 + 192**2}


def test_vectors_without_variance_have_no_whitened_values(spark):
    rows = table(spark, [[0.5, 0.5]] * 3)
    fitted = whitening.fit(rows)
    assert [x["whitened"] for x in whitening.whiten(rows, fitted).collect()] == [[None, None]] * 3
    assert whitening.identity_error(rows, fitted) == 0


def test_nothing_to_learn_from(spark):
    rows = table(spark, ODD)
    assert whitening.fit(rows) is None
    assert vector_codes.compress(spark, rows) is None


def test_lengths_must_agree(spark):
    with pytest.raises(Exception, match="differ in length"):
        whitening.fit(table(spark, [[1.0, 2.0], [1.0]]).coalesce(1))


def plain_codes(x, parts, entries, rounds):
    x = x.reshape(len(x), parts, -1)
    books = x[:entries].transpose(1, 0, 2).copy()

    def errors(part):
        return ((x[:, part, None] - books[part][None]) ** 2).sum(axis=2)

    for _ in range(rounds):
        for part in range(parts):
            nearest = errors(part).argmin(axis=1)
            for entry in np.unique(nearest):
                books[part, entry] = x[nearest == entry, part].sum(axis=0) // (nearest == entry).sum()
    found = [errors(part) for part in range(parts)]
    return np.stack([e.argmin(axis=1) for e in found], axis=1), sum(e.min(axis=1) for e in found), books


def test_codes_equal_comparing_every_entry(spark):
    # Clusters, so that whole balls go to one entry, a very common vector, and ties between equal entries.
    centres = np.array(draw(6, 8, 2)) * 20
    vectors = [(centres[i % 6] + x).astype(np.float32).tolist() for i, x in enumerate(np.array(draw(900, 8, 3)))]
    vectors[3:6] = [vectors[2]] * 3
    vectors += [[0.125] * 8] * 400
    labels = [None if i % 5 == 0 else i % 3 for i in range(len(vectors) + len(ODD))]
    found = vector_codes.compress(spark, table(spark, [*vectors, *ODD], labels), parts=4, entries=16, rounds=3)
    code, error, books = plain_codes(np.floor(1024 * np.array(vectors)).astype(int), 4, 16, 3)
    rows = found.rows.orderBy("id").collect()
    assert (found.codebooks == books).all()
    assert [(x["id"], x["label"], x["code"], x["error"]) for x in rows] == [
        (i, labels[i], code[i].tolist(), error[i]) for i in range(len(vectors))
    ]


def test_a_ball_goes_to_its_only_entry_from_cached_sums():
    points = np.floor(np.random.default_rng(5).normal(0, 9, (2000, 4)))
    balls, order = vector_codes.build_balls(points)
    assert sorted(order) == list(range(2000))
    for centre, radius, (first, last) in zip(balls.centres, balls.radii, balls.ranges):
        assert (vector_codes.distances(points[order[first:last]], centre) <= radius + 1e-9).all()
    entries = np.array([[0.0] * 4, [1e6] * 4])
    # The points would add up otherwise; only the root's cached sum is right.
    owner, sums, counts = vector_codes.assign(balls, np.full_like(points, np.nan), entries)
    assert not owner.any() and counts.tolist() == [2000, 0] and (sums[0] == points.sum(axis=0)).all()


def test_fewer_vectors_than_entries(spark):
    found = vector_codes.compress(spark, table(spark, [[1.0] * 4, [2.0] * 4]))
    assert found.rows.agg(F.sum("error")).first()[0] == 0 and found.codebooks.shape == (4, 2, 1)
