"""Quality rules: a conditional random field marks each line as content or boilerplate.

The field has two labels. A line's features (length, symbols, separators, case,
repeats and the like) and the label of the line before give each labelling a
weight, and Viterbi decoding finds the best one. A document is kept if the
content lines hold enough of its characters and it passes the base rules.

The field is trained on documents of known quality: lines of good ones are
content, lines of bad ones boilerplate. Without such documents of both kinds,
every line is content.

Words are runs without ASCII white space. A missing or empty text has no words
and fails the base rules. Rows that share an identifier are judged one by one.
Only the named columns are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.arrow import mix, slices, words

SYMBOLS = r"[#*$%&|<>]"
WIDTH = 5
N_FEATURES = 11


def base_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of each text."""
    texts = pc.fill_null(texts, "")
    found, starts = words(texts)
    n = len(texts)
    row = np.repeat(np.arange(n), np.diff(starts))
    code = found.dictionary_encode().indices.to_numpy().astype(np.uint64) if len(found) else np.array([], np.uint64)
    repeated = np.zeros(len(code), np.int64)
    if len(code) >= WIDTH:
        last = len(code) - WIDTH + 1
        window = mix(row[:last].astype(np.uint64))  # windows are compared within a text
        for k in range(WIDTH):
            window = mix(window + code[k : k + last] + np.uint64(k))
        inside = np.flatnonzero(row[:last] == row[WIDTH - 1 :])
        _, inverse, counts = np.unique(window[inside], return_inverse=True, return_counts=True)
        twice = inside[counts[inverse] > 1]
        for k in range(WIDTH):
            repeated[twice + k] = 1
    lines, line_row, _ = text_lines(texts)
    full = pc.match_substring_regex(lines, r"[^ \t\n\v\f\r]").to_numpy(zero_copy_only=False)
    return {
        "n_words": np.diff(starts),
        "word_chars": np.bincount(row, pc.utf8_length(found).to_numpy(), n).astype(np.int64),
        "n_symbols": pc.count_substring_regex(texts, SYMBOLS).to_numpy().astype(np.int64),
        "n_dup_lines": np.bincount(line_row, seen_before(lines, line_row) & full, n).astype(np.int64),
        "n_repeat_words": np.bincount(row, repeated, n).astype(np.int64),
    }


def text_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All lines, the text of each, and each line's number in its text."""
    lists = pc.split_pattern(texts, "\n")
    row = pc.list_parent_indices(lists).to_numpy()
    first = np.searchsorted(row, np.arange(len(texts)))
    return lists.flatten(), row, np.arange(len(row)) - first[row]


def seen_before(lines: pa.Array, row: np.ndarray) -> np.ndarray:
    """Whether an equal line comes earlier in the same text."""
    key = row.astype(np.int64) * (len(lines) + 1) + lines.dictionary_encode().indices.to_numpy()
    first = np.unique(key, return_index=True)[1]
    seen = np.ones(len(lines), bool)
    seen[first] = False
    return seen


def line_features(lines: pa.Array, row: np.ndarray, number: np.ndarray) -> np.ndarray:
    """Features between 0 and 1 of each line, the first being constant."""
    size = np.maximum(pc.utf8_length(lines).to_numpy(), 1)
    found, starts = words(lines)
    n_words = np.diff(starts)
    line = np.repeat(np.arange(len(lines)), n_words)
    code = found.dictionary_encode().indices.to_numpy().astype(np.int64)
    distinct = np.bincount(np.unique(line * (len(found) + 1) + code) // (len(found) + 1), minlength=len(lines))

    def count(pattern: str) -> np.ndarray:
        return pc.count_substring_regex(lines, pattern).to_numpy()

    return np.stack(
        [
            np.ones(len(lines)),
            np.minimum(n_words / 20, 1),
            n_words == 0,
            np.minimum(5 * count(SYMBOLS) / size, 1),
            count(r"[0-9]") / size,
            count(r"\p{Lu}") / size,
            np.minimum(5 * count(r"[!?;:=/\\_{}]") / size, 1),
            1 - distinct / np.maximum(n_words, 1),
            seen_before(lines, row),
            pc.match_substring_regex(lines, r"[.!?…\"»)]\s*$").to_numpy(zero_copy_only=False),
            number == 0,
        ],
        axis=1,
    ).astype(float)


def by_step(row: np.ndarray, number: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each line number: the positions of the lines with it, and their texts. All texts advance together."""
    order = np.argsort(number, kind="stable")
    ends = np.searchsorted(number[order], np.arange(1, number.max() + 2)) if len(number) else []
    start = 0
    for end in ends:
        yield order[start:end], row[order[start:end]]
        start = end


def viterbi(scores: np.ndarray, moves: np.ndarray, row: np.ndarray, number: np.ndarray) -> np.ndarray:
    """Best labelling of the lines of all texts; a tie goes to label 0, boilerplate."""
    best = np.zeros((row.max() + 1 if len(row) else 0, 2))
    origin, label, steps = np.zeros((len(row), 2), int), np.zeros(len(row), int), list(by_step(row, number))
    for k, (at, texts) in enumerate(steps):
        if k:
            through = best[texts][:, :, None] + moves
            origin[at] = through.argmax(axis=1)
            best[texts] = through.max(axis=1) + scores[at]
        else:
            best[texts] = scores[at]
    now = best.argmax(axis=1)
    for at, texts in reversed(steps):
        label[at] = now[texts]
        now[texts] = origin[at, now[texts]]
    return label


def gradient(weights: np.ndarray, moves: np.ndarray, x: np.ndarray, y: np.ndarray, row: np.ndarray, number: np.ndarray):
    """Gradient of the log likelihood of labels ``y`` by forward and backward sums."""
    scores, steps, n = x @ weights, list(by_step(row, number)), row.max() + 1
    ahead, behind = np.zeros((len(row), 2)), np.zeros((len(row), 2))
    last = np.zeros((n, 2))
    for k, (at, texts) in enumerate(steps):
        ahead[at] = scores[at] + (np.logaddexp.reduce(last[texts][:, :, None] + moves, axis=1) if k else 0)
        last[texts] = ahead[at]
    total = np.logaddexp.reduce(last, axis=1)
    after, seen = np.zeros((n, 2)), np.zeros(n, bool)
    expected, actual = np.zeros((2, 2)), np.zeros((2, 2))
    place = np.zeros(n, int)
    for at, texts in reversed(steps):
        follows = seen[texts]
        behind[at] = np.where(follows[:, None], np.logaddexp.reduce(moves[None] + after[texts][:, None, :], axis=2), 0)
        if follows.any():
            a, t = at[follows], texts[follows]
            pair = ahead[a][:, :, None] + moves + after[t][:, None, :] - total[t][:, None, None]
            expected += np.exp(pair).sum(axis=0)
            np.add.at(actual, (y[a], y[place[t]]), 1)
        after[texts], seen[texts], place[texts] = behind[at] + scores[at], True, at
    share = np.exp(ahead + behind - total[row][:, None])
    return x.T @ (np.eye(2)[y] - share), actual - expected


def train_field(texts: list[str], good: list[bool], rounds: int = 150, rate: float = 0.3) -> tuple[np.ndarray, np.ndarray]:
    """Weights [feature, label] and moves [label before, label] by gradient ascent with per-weight step sizes."""
    weights, moves = np.zeros((N_FEATURES, 2)), np.zeros((2, 2))
    if len(set(good)) < 2:
        weights[0, 1] = 1.0
        return weights, moves
    lines, row, number = text_lines(pa.array(texts, pa.string()))
    x, y = line_features(lines, row, number), np.array(good, int)[row]
    # The first line is often a heading that any document may have, so it tells little.
    sums_w, sums_m = np.full(weights.shape, 1e-8), np.full(moves.shape, 1e-8)
    for _ in range(rounds):
        by_weight, by_move = gradient(weights, moves, x, y, row, number)
        by_weight, by_move = by_weight / len(row) - 1e-4 * weights, by_move / len(row) - 1e-2 * moves
        sums_w += by_weight**2
        sums_m += by_move**2
        weights += rate * by_weight / np.sqrt(sums_w)
        moves += rate * by_move / np.sqrt(sums_m)
    return weights, moves


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", quality_col: str = "quality", per_label: int = 400):
    """Train on about ``per_label`` good and as many bad documents, drawn by a hash; only these reach the driver."""
    known = labels.select(labels[id_col].alias("id"), labels[quality_col].alias("quality")).where("quality in (0, 1)")
    sizes = {x["quality"]: x["count"] for x in known.groupBy("quality").count().collect()}
    share = F.when(F.col("quality") == 1, min(1.0, per_label / sizes.get(1, 1))).otherwise(min(1.0, per_label / sizes.get(0, 1)))
    drawn = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_003)) <= share * 1_000_003)
    # The drawn labels are few by construction.
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).join(F.broadcast(drawn), "id").where("text is not null")
    rows = sorted((x["text"], x["quality"] == 1) for x in rows.select("text", "quality").collect())
    return train_field([x for x, _ in rows], [good for _, good in rows])


def judge(docs: DataFrame, field: tuple[np.ndarray, np.ndarray], id_col: str = "doc_id", text_col: str = "text", least_content: float = 0.5) -> DataFrame:
    """id, the base counts, base_failed, content_share and kept of every document."""
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    weights, moves = field

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = pc.fill_null(batch["text"], "")
            counts = base_counts(texts)
            failed = (counts["n_words"] < 10) | (100 * counts["n_repeat_words"] > 20 * counts["n_words"])
            lines, row, number = text_lines(texts)
            label = viterbi(line_features(lines, row, number) @ weights, moves, row, number)
            size = pc.utf8_length(lines).to_numpy()
            share = np.bincount(row, size * label, len(texts)) / np.maximum(np.bincount(row, size, len(texts)), 1)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], *[pa.array(counts[x]) for x in names], pa.array(failed), pa.array(share), pa.array(~failed & (share >= least_content))],
                ["id", *names, "base_failed", "content_share", "kept"],
            )

    rows = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].alias("text"))
    longs = ", ".join(f"{x} long" for x in names)
    return rows.mapInArrow(run, f"id long, {longs}, base_failed boolean, content_share double, kept boolean")
