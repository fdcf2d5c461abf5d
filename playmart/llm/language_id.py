"""Language identification by interpolated Kneser-Ney character models.

A model is trained for each language on the character n-grams of words, with a
mark before and after every word. Each order has one sorted array of n-gram
hashes, and beside it the log probabilities of that n-gram's last character in
all languages. A text is scored by the cross-entropy per character of its whole
content; the language with the lowest wins. Distinct words are scored once per
batch and weighted by how often a text has them.

The score is the winner's share of the likelihood per character, sharpened by a
factor fitted on labelled texts that the models have not seen. These also give
the cross-entropy that nearly all texts in a known language stay below; a text
well beyond it is rejected. The fewer characters a text has, the wider is the margin.

A text that is missing or has no letter is ``und`` with score 0 and is rejected.
Ties go to the language that sorts first. Without any labelled text everything
is ``und``, and ``keep_identified`` keeps all documents, as nothing can be told about
them. Only the named columns are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.llm.arrow import mix, slices
from playmart.session import materialize

NOT_LETTERS = r"[^\p{L}\p{M}]+"
WORDS_AT_ONCE = 20_000
EDGE = "\x01"  # stands for the blank on either side of a word
# Margin of rejection in nats per character: for any text, and for one character. The latter is five standard
# deviations of a character's cost, about 2 nats each, and shrinks with the root of the text's length.
MARGIN, CHARACTER_MARGIN = 1.0, 10.0


def letter_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lower-case runs of letters of all texts, and the row of each."""
    lists = pc.split_pattern_regex(pc.utf8_lower(pc.fill_null(texts, "")), NOT_LETTERS)
    flat, rows = lists.flatten(), pc.list_parent_indices(lists).to_numpy()
    full = pc.greater(pc.binary_length(flat), 0)
    return flat.filter(full), rows[full.to_numpy(zero_copy_only=False)]


def characters(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the words, each between two edge marks, and the word of each."""
    joined = "".join(f"{EDGE}{x}{EDGE}" for x in words.to_pylist())
    points = np.frombuffer(joined.encode("utf-32-le"), "<u4").astype(np.uint64)
    lengths = pc.utf8_length(words).to_numpy() + 2
    return points, np.repeat(np.arange(len(words)), lengths)


def gram_hashes(points: np.ndarray, word: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the n-grams and of their first n-1 characters, and the positions where they end."""
    n = len(points) - order + 1
    if n <= 0:
        return np.array([], np.uint64), np.array([], np.uint64), np.array([], np.int64)
    ends = np.flatnonzero(word[:n] == word[order - 1 :]) + order - 1
    context = np.full(len(ends), order, np.uint64)
    for back in range(order - 1, 0, -1):
        context = mix(context + points[ends - back])
    return mix(context + points[ends] + np.uint64(1 << 40)), context, ends


@dataclass
class LanguageModels:
    """For each order, sorted n-gram hashes with log probabilities, and sorted context hashes with log backoff weights."""

    languages: list[str]
    grams: list[tuple[np.ndarray, np.ndarray]]
    contexts: list[tuple[np.ndarray, np.ndarray]]
    unseen: float
    sharpness: float = 1.0
    usual: float = float("inf")

    def word_costs(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy (nats, summed over characters) of each word in each language, and the number of characters."""
        points, word = characters(words)
        first = np.concatenate([[True], word[1:] != word[:-1]])
        log_p = np.full((len(points), len(self.languages)), self.unseen)
        for order, ((keys, values), (outer, weights)) in enumerate(zip(self.grams, self.contexts), 1):
            hashes, context, ends = gram_hashes(points, word, order)
            # Seen n-grams have their interpolated probability; for others the lower order's is weighted.
            at = np.minimum(np.searchsorted(outer, context), len(outer) - 1)
            known = outer[at] == context
            log_p[ends[known]] += weights[at[known]]
            at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
            known = keys[at] == hashes
            seen = values[at[known]]
            log_p[ends[known]] = np.where(np.isnan(seen), log_p[ends[known]], seen)
        log_p[first] = 0  # the mark before a word is given
        costs = np.stack([np.bincount(word, -log_p[:, i], len(words)) for i in range(len(self.languages))], axis=1)
        return costs, pc.utf8_length(words).to_numpy() + 1

    def entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per character of each text in each language, NaN where there is no letter, and the number of characters."""
        words, rows = letter_words(texts)
        total, size = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        if len(words):
            coded = words.dictionary_encode()
            portions = [self.word_costs(coded.dictionary[at : at + WORDS_AT_ONCE]) for at in range(0, len(coded.dictionary), WORDS_AT_ONCE)]
            costs, lengths = (np.concatenate(x) for x in zip(*portions))
            # Marks alone, such as the one that colours an emoji, are no word of any language.
            lettered = pc.match_substring_regex(coded.dictionary, r"\pL").to_numpy(zero_copy_only=False)
            costs, lengths = costs * lettered[:, None], lengths * lettered
            code = coded.indices.to_numpy()
            size = np.bincount(rows, lengths[code], len(texts))
            for i in range(len(self.languages)):
                total[:, i] = np.bincount(rows, costs[code, i], len(texts))
        with np.errstate(invalid="ignore", divide="ignore"):
            return np.where(size[:, None] > 0, total / size[:, None], np.nan), size

    def classify(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Language number (-1 for none), score and whether the text is rejected."""
        cost, size = self.entropies(texts)
        none = np.isnan(cost[:, 0])
        cost[none] = 0
        best = cost.argmin(axis=1)
        lowest = cost.min(axis=1)
        share = 1 / np.exp(-self.sharpness * (cost - lowest[:, None])).sum(axis=1)
        highest = self.usual + MARGIN + CHARACTER_MARGIN / np.sqrt(np.maximum(size, 1))
        return np.where(none, -1, best), np.where(none, 0.0, share), none | (lowest > highest)


def count_grams(texts: pa.Array, order: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each order: distinct n-grams, their contexts and counts. Lower orders count the distinct characters before."""
    found = pc.value_counts(letter_words(texts)[0])
    words, times = found.field("values"), found.field("counts").to_numpy()
    points, word = characters(words)
    counted, longer = [], None
    for n in range(order, 0, -1):
        hashes, context, ends = gram_hashes(points, word, n)
        times_here = times[word[ends]].astype(float)
        if longer is not None:
            # An n-gram counts once for each character before it; at the start of a word, as often as the word occurs.
            before = longer[ends]
            inner = before != 0
            one_each = np.zeros(len(ends), bool)
            one_each[np.unique(mix(hashes + mix(before)), return_index=True)[1]] = True
            times_here = np.where(inner, one_each, times_here if n > 1 else 0.0)
        distinct, at, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        counted.append((distinct, context[at], np.maximum(1.0, np.bincount(inverse, times_here, len(distinct)))))
        longer = np.zeros(len(points), np.uint64)
        longer[ends] = hashes
    return counted[::-1]


def train_models(texts: dict[str, list[str]], order: int = 4, discount: float = 0.75, alphabet: int = 1000) -> LanguageModels:
    """Models of the given texts by language. ``alphabet`` is the number of characters among which an unseen one is drawn."""
    languages = sorted(texts)
    unseen = -float(np.log(alphabet))
    counted = [count_grams(pa.array(texts[x], pa.string()), order) for x in languages]
    grams, contexts = [], []
    for n in range(order):
        keys = np.unique(np.concatenate([x[n][0] for x in counted]))
        outer = np.unique(np.concatenate([x[n][1] for x in counted]))
        values, weights = np.full((len(keys), len(languages)), np.nan), np.zeros((len(outer), len(languages)))
        for i, by_order in enumerate(counted):
            distinct, context, counts = by_order[n]
            at = np.searchsorted(outer, context)
            total, kinds = np.bincount(at, counts, len(outer)), np.bincount(at, minlength=len(outer))
            with np.errstate(divide="ignore", invalid="ignore"):
                weight = np.where(total > 0, discount * kinds / total, 1.0)
            weights[:, i] = np.log(weight)
            # Probability of the direct count; the lower order's part is added below.
            values[np.searchsorted(keys, distinct), i] = (counts - discount) / total[at]
        grams.append((keys, values))
        contexts.append((outer, weights))
    models = LanguageModels(languages, grams, contexts, unseen)
    _interpolate(models, texts)
    return models


def _interpolate(models: LanguageModels, texts: dict[str, list[str]]) -> None:
    """Turn each n-gram's direct probability into the log of its sum with the weighted lower order."""
    seen = pc.unique(letter_words(pa.array([x for part in texts.values() for x in part], pa.string()))[0])
    final = [values.copy() for _, values in models.grams]
    for first in range(0, len(seen), WORDS_AT_ONCE):
        points, word = characters(seen[first : first + WORDS_AT_ONCE])
        log_p = np.full((len(points), len(models.languages)), models.unseen)
        for order, ((keys, values), (outer, weights)) in enumerate(zip(models.grams, models.contexts), 1):
            hashes, context, ends = gram_hashes(points, word, order)
            lower = log_p[ends] + weights[np.searchsorted(outer, context)]
            at = np.searchsorted(keys, hashes)
            direct = values[at]
            log_p[ends] = np.where(np.isnan(direct), lower, np.log(np.nan_to_num(direct) + np.exp(lower)))
            final[order - 1][at] = np.where(np.isnan(direct), np.nan, log_p[ends])
    models.grams = [(keys, values) for (keys, _), values in zip(models.grams, final)]


def fit(
    labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id", per_language: int = 1000, order: int = 4
) -> LanguageModels:
    """Train on up to ``per_language`` texts of each language, drawn by a hash; every fifth of them calibrates.

    The drawn texts are the only rows that reach the driver.
    """
    rows = labelled.select(labelled[id_col].alias("id"), labelled[text_col].alias("text"), labelled[lang_col].alias("lang"))
    rows = rows.where("lang is not null and text is not null")
    # Draw about twice the number by a threshold on the hash first, so that few texts are sorted.
    sizes = {x["lang"]: x["count"] for x in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModels([], [], [], 0.0)
    share = F.create_map(*[x for lang, n in sizes.items() for x in (F.lit(lang), F.lit(min(1.0, 2 * per_language / n)))])
    draw = F.pmod(F.xxhash64("id", "text"), F.lit(1_000_003))
    drawn = rows.where(draw <= share[F.col("lang")] * 1_000_003).withColumn("draw", draw)
    order_by = Window.partitionBy("lang").orderBy("draw", "text")
    drawn = drawn.withColumn("n", F.row_number().over(order_by)).where(F.col("n") <= per_language).collect()
    kept: dict[str, list[str]] = {}
    held: list[tuple[str, str]] = []
    for x in drawn:
        if x["n"] % 5 == 0:
            held.append((x["text"], x["lang"]))
        else:
            kept.setdefault(x["lang"], []).append(x["text"])
    models = train_models(kept, order)
    if held:
        calibrate(models, held)
    return models


def calibrate(models: LanguageModels, held: list[tuple[str, str]]) -> None:
    """Fit the sharpness by likelihood, and find the usual cross-entropy, on texts with known language."""
    cost, _ = models.entropies(pa.array([x for x, _ in held], pa.string()))
    full = ~np.isnan(cost[:, 0])
    truth = np.array([models.languages.index(lang) for _, lang in held])[full]
    cost = cost[full]
    if not len(cost):
        return
    own = cost[np.arange(len(cost)), truth]
    factors = 2.0 ** np.arange(-2, 9)
    loss = [np.log(np.exp(-x * (cost - cost.min(axis=1)[:, None])).sum(axis=1)).mean() + x * (own - cost.min(axis=1)).mean() for x in factors]
    models.sharpness = float(factors[int(np.argmin(loss))])
    # A quantile, and the best language's cost: a few odd or mislabelled texts do not move it.
    models.usual = float(np.quantile(cost.min(axis=1), 0.99))


def identify(docs: DataFrame, models: LanguageModels, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id, lang, score and rejected for every document."""
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = shared.value
        names = np.array([*held.languages, "und"], object)
        for batch in slices(batches, "text"):
            best, score, rejected = (
                held.classify(batch["text"]) if held.languages else (np.full(batch.num_rows, -1), np.zeros(batch.num_rows), np.ones(batch.num_rows, bool))
            )
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(names[best]), pa.array(score), pa.array(rejected)], ["id", "lang", "score", "rejected"])

    rows = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].alias("text"))
    return rows.mapInArrow(run, "id long, lang string, score double, rejected boolean")


def keep_identified(docs: DataFrame, models: LanguageModels, text_col: str = "text") -> DataFrame:
    """``docs``, which must be read from files, without the rows that are rejected; all columns stay.

    Only the places of rejected rows come back from the tasks that judge them.
    """
    if not models.languages:
        return docs
    shared, meta = docs.sparkSession.sparkContext.broadcast(models), docs.metadataColumn("_metadata")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield batch.select(["_file", "_row"]).filter(pa.array(shared.value.classify(batch["text"])[2]))

    rows = docs.select(meta["file_path"].alias("_file"), meta["row_index"].alias("_row"), docs[text_col].alias("text"))
    rejected = materialize(rows.mapInArrow(run, "_file string, _row long"), "unknown-languages")
    return docs.join(rejected, (meta["file_path"] == rejected["_file"]) & (meta["row_index"] == rejected["_row"]), "left_anti")
