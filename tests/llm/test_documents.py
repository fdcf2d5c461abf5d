"""Operators on documents, each against a plain version of what it computes.

All texts are made up for the tests; the tokens in them are no real credentials.
"""

import base64
import hashlib
import itertools
import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from playmart.llm import (
    byte_bpe,
    exact_dedup,
    language_id,
    near_dedup,
    packing,
    quality_rules,
    secret_scan,
    sharding,
    token_files,
)
from playmart.llm.encoding import library_encoder, text_encoder
from playmart.session import materialize, new_run_dir

SCHEMA = "doc_id long, text string, lang string, source string, id string, _id int"
WORDS = "the river runs past old stone mills and carries boats of grain down to a quiet harbour each autumn".split()


def prose(seed, n=60):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(["", "s", "ly"]) for _ in range(n))


def near_copy(text, at):
    words = text.split()
    words[at] = "changed"
    return " ".join(words)


TEXTS = [
    *(prose(i) for i in range(12)),
    prose(0),
    prose(0).upper(),
    near_copy(prose(1), 3),
    near_copy(prose(1), 50),
    near_copy(near_copy(prose(1), 3), 30),
    "one two",
    "One  two\n",
    "É",
    "é",
    "",
    None,
    "   \n\t ",
    "漢字 🙂 x\x1cy",
    "z" * 30_000,
    prose(99, 6000),
]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd and repeated rows, with columns whose names the operators use themselves."""
    rows = [(i, x, "en", "src", "clash", 7) for i, x in enumerate(TEXTS)]
    rows += [(3, TEXTS[3], "en", "src", "clash", 7), (None, "no identifier here at all", None, None, None, None)]
    folder = new_run_dir(spark, "test-docs")
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(folder)
    return spark.read.parquet(folder)


@pytest.fixture(scope="module")
def empty(spark):
    folder = new_run_dir(spark, "test-empty")
    spark.createDataFrame([], SCHEMA).write.parquet(folder)
    return spark.read.parquet(folder)


def lowered(text):
    return re.sub("[A-Z]", lambda x: x[0].lower(), text or "")


def of_one_byte(text):
    return F.unhex(F.substring(F.sha2(text, 256), 1, 1))


@pytest.mark.parametrize("digest", [exact_dedup.sha256, of_one_byte])
def test_exact_copies_whatever_the_digest(spark, docs, digest):
    """A digest of four bits makes different texts meet; comparing all bytes must keep them apart."""
    found = exact_dedup.find_copies(spark, docs, digest=digest).collect()
    groups = {}
    for x in docs.collect():
        groups.setdefault(lowered(x["text"]), []).append(x["doc_id"])
    by_id = {i: v for v in groups.values() for i in v}
    assert len(found) == docs.count()
    for x in found:
        group = by_id[x["id"]]
        assert x["group_size"] == len(group)
        assert x["keep_id"] == max((i for i in group if i is not None), default=None)
    assert sum(x["kept"] for x in found) == len(groups)
    assert exact_dedup.drop_copies(spark, docs).columns == docs.columns


def test_state_goes_on_with_later_documents(spark):
    folder = new_run_dir(spark, "test-state")
    row = lambda i: spark.createDataFrame([(i, "file", i, bytearray(b"d"))], "id long, file string, row long, digest binary")
    for i in (4, 9, 2):
        row(i).write.mode("append").parquet(f"{folder}/in")
        exact_dedup.announce(spark, f"{folder}/in", f"{folder}/state")
    [held] = exact_dedup.known_digests(spark, f"{folder}/state").collect()
    assert (held["keeper"]["id"], held["n"]) == (9, 3)


def shingles(text):
    words = re.findall("[^\x20\x09-\x0d]+", lowered(text))
    return set(zip(*[words[i:] for i in range(5)])) if len(words) > 4 else {tuple(words)} - {()}


def expected_components(texts):
    sets, top = {i: shingles(x) for i, x in texts.items()}, {i: i for i in texts}

    def root(i):
        return i if top[i] == i else root(top[i])

    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((root(a), root(b)))
            top[high] = low
    return {i: root(i) for i in texts}


def test_near_duplicates_equal_comparing_all_pairs(spark, docs):
    texts = {i: x for i, x in enumerate(TEXTS)}
    expected = expected_components(texts)
    found = near_dedup.near_duplicates(spark, docs).where("id is not null").collect()
    assert {x["id"]: x["component_id"] for x in found} == expected
    assert {x["id"]: x["n_shingles"] for x in found} == {i: len(shingles(x)) for i, x in texts.items()}
    assert all(x["kept"] == (x["id"] == x["component_id"]) for x in found)


def test_chain_of_near_duplicates_is_one_component(spark):
    """Neighbours in the chain are linked, its ends are not."""
    texts, words = {}, prose(5, 120).split()
    for i in range(25):
        words[i * 4] = f"new{i}"
        texts[i] = " ".join(words)
    expected = expected_components(texts)
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    found = {x["id"]: x["component_id"] for x in near_dedup.near_duplicates(spark, docs).collect()}
    assert found == expected and set(expected.values()) == {0}


def test_texts_that_share_an_identifier_are_told_apart(spark):
    """Identifier 1 has a near copy of text 0 and a text of its own, 2 has two near copies of each other."""
    texts = [(0, prose(0)), (1, near_copy(prose(0), 3)), (1, prose(1)), (2, prose(2)), (2, near_copy(prose(2), 3))]
    folder = new_run_dir(spark, "test-shared")
    spark.createDataFrame(texts, "doc_id long, text string").coalesce(1).write.parquet(folder)
    docs = spark.read.parquet(folder)
    found = near_dedup.near_duplicates(spark, docs).collect()
    assert sorted((x["id"], x["component_id"]) for x in found) == [(0, 0), (1, 0), (1, 1), (2, 2), (2, 2)]
    left = [tuple(x) for x in near_dedup.drop_near_duplicates(spark, docs).collect()]
    assert len(left) == 3 and {texts[0], texts[2]} < set(left) and set(left) < set(texts)


def test_sketches_take_little_memory():
    n, size = 1000, 20
    sets = near_dedup.mix(np.arange(n * size, dtype=np.uint64))
    tracemalloc.start()
    bits = near_dedup.sketch_bits(sets, np.arange(0, n * size + 1, size))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert bits.shape == (n, near_dedup.SKETCH // 8)
    assert peak < 8 * bits.nbytes


def test_estimated_similarity_follows_the_sets(spark):
    import pyarrow as pa

    pairs = [(prose(i, 300), near_copy(near_copy(prose(i, 300), 100), 200)) for i in range(40)]
    sets, starts = near_dedup.shingle_sets(pa.array([x for pair in pairs for x in pair]))
    _, bits = near_dedup.signatures(sets, starts)
    rows = [(bits[2 * i].tolist(), bits[2 * i + 1].tolist()) for i in range(len(pairs))]
    got = spark.createDataFrame(rows, "a array<long>, b array<long>").select(near_dedup.estimated_similarity("a", "b")).collect()
    truth = np.mean([len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b)) for a, b in pairs])
    assert abs(np.mean([x[0] for x in got]) - truth) < 0.02


SECRETS = [f'token = "{hashlib.sha1(str(i).encode()).hexdigest()}"' for i in range(60)]


def test_secrets_are_masked_and_long_words_stay(spark):
    rows = [(i, f"{prose(i)} extraordinarilylongword {x} {prose(i)}", "src") for i, x in enumerate(SECRETS)]
    rows += [(100, None, None), (101, "", "src"), (102, "internationalisations 1234567890123456", "src")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = secret_scan.find_secrets(spark, docs).collect()
    assert {x["value"] for x in found if x["secret"]} == {x.split('"')[1] for x in SECRETS}
    texts = {x["doc_id"]: x["text"] for x in secret_scan.redact(spark, docs).collect()}
    assert len(texts) == len(rows) and texts[100] is None
    assert all("[secret]" in texts[i] and "extraordinarilylongword" in texts[i] for i in range(60))


# Made up for the test: an unbroken key of 1,600 characters, a token in parts, short passwords and ones with other signs.
LONG_KEY = "".join(base64.b64encode(hashlib.sha256(str(i).encode()).digest()[:30]).decode() for i in range(40))
ASSIGNED = {
    f'private_key = "{LONG_KEY}"': LONG_KEY,
    f"token: eyJhbGciOiJIUzI1NiJ9.{LONG_KEY}.c2lnbmF0dXJl": f"eyJhbGciOiJIUzI1NiJ9.{LONG_KEY}.c2lnbmF0dXJl",
    'password = "hunter2"': "hunter2",
    "pwd: Tr0ub4dor&3,": "Tr0ub4dor&3",
    """{"password": "two words \\" and $1 \\E"}""": 'two words \\" and $1 \\E',
    "config['passwd'] = 'summer'": "summer",
    "password=1234": "1234",
}


def test_a_value_is_judged_by_its_strongest_place(spark):
    value = SECRETS[0].split('"')[1]
    text = f'{prose(0)} x{value} and {value} are mentioned, then id = "{value}" is set, and {value} again'
    docs = spark.createDataFrame([(1, text, "src")], "doc_id long, text string, source string")
    before = {x["value"]: x["before"] for x in secret_scan.candidates(docs).collect()}
    assert before == {value: text[text.index(f'"{value}') - 39 :][:40], f"x{value}": f"{prose(0)} "[-40:]}


def test_secrets_of_any_length_and_characters_are_masked(spark):
    rows = [(i, f"{prose(i)} extraordinarilylongword {x} {prose(i)}", "src") for i, x in enumerate(SECRETS)]
    rows += [(100 + i, f"In summer 12345 boats. {x} {prose(i)}", "src") for i, x in enumerate(ASSIGNED)]
    rows += [(None, f"{prose(i)} {x}", None) for i, x in enumerate(SECRETS[:3])]
    rows += [(200, "password = None; token = get_token(); if token == other: pass", "src")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    masked = secret_scan.redact(spark, docs).collect()
    assert {x["text"] for x in masked if x["doc_id"] is None} == {f'{prose(i)} token = "[secret]"' for i in range(3)}
    texts = {x["doc_id"]: x["text"] for x in masked}
    for i, (place, value) in enumerate(ASSIGNED.items()):
        assert texts[100 + i] == f"In summer 12345 boats. {place.replace(value, '[secret]')} {prose(i)}"
    assert texts[200] == rows[-1][1]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoders_give_the_library_s_ids(name):
    path, draw = os.path.join(os.environ["TOKENIZER_DIR"], name), random.Random(3)
    texts = ["".join(draw.choices("ab'sSΣİ \n\t.,1²éÉ́漢🙂!<|>\x1c\0 ", k=draw.randint(0, 30))) for _ in range(3000)]
    texts += ["It's  here\n\n now ", "a   b", " <|endoftext|> x", prose(1)]
    whole = library_encoder(path)
    for text, ids in zip(texts, text_encoder(path).encode(pa.array(texts))):
        assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)


def test_packing_is_gapless_tight_and_complete(spark, docs):
    packed = packing.pack_documents(spark, docs, capacity=64).toPandas()
    for _, x in packed.groupby("sequence_id"):
        x = x.sort_values("offset")
        assert (x["offset"] == x["length"].cumsum() - x["length"]).all() and x["length"].sum() <= 64
    assert packed["sequence_id"].nunique() <= 1.02 * packed["length"].sum() / 64 + 2
    encoder = text_encoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for key in (0, 21, 22, 26):
        pieces = packed[packed["id"] == key].sort_values("piece")
        assert b"".join(pieces["ids"]) == encoder.encode(pa.array([TEXTS[key]], pa.string()))[0] + b"\1\0\0\0"
        assert (pieces["length"].iloc[:-1] == 64).all()


def test_token_files_give_back_single_documents(spark, docs):
    index = token_files.write_token_files(docs, new_run_dir(spark, "test-tokens"))
    rows = token_files.read_token_files(index, documents_per_read=4).collect()
    rows.sort(key=lambda x: x["start"])
    keys = [x["id"] for x in rows]
    assert keys[0] is None and keys[1:] == sorted([*range(len(TEXTS)), 3])
    assert [x["start"] for x in rows] == [0, *itertools.accumulate(x["n_tokens"] for x in rows)][:-1]
    assert all(zlib.crc32(x["ids"]) == x["ids_crc32"] for x in rows)
    file = index.first()["file"]
    with token_files.open_file(file) as stream:
        reader = token_files.TokenFileReader(stream)
        [ids] = reader.ids(len(reader.keys) - 1, len(reader.keys))
        assert ids[-4:] == b"\0\0\0\0"


@pytest.mark.parametrize("leaf,window", [(4, 1), (9, 2), (40, 4)])
def test_tree_of_parts_encodes_like_the_whole(leaf, window):
    bpe = byte_bpe.encoding(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    tree, draw = byte_bpe.TreeEncoder(bpe, leaf, window), random.Random(leaf)
    for _ in range(3000):
        text = "".join(draw.choices("ab'sre  \n\t.,12é漢🙂!\x1c ", k=draw.randint(0, 90)))
        ids = tree.encode(text)
        assert ids == bpe.encode_ordinary(text), repr(text)
        assert tree.decode(ids) == text.encode()


def test_byte_bpe_round_trip(spark, docs):
    found = byte_bpe.decode_documents(byte_bpe.encode_documents(docs)).where("id is not null").collect()
    assert {x["id"]: x["decoded_sha256"] for x in found} == {i: hashlib.sha256((x or "").encode()).hexdigest() for i, x in enumerate(TEXTS)}


def test_shards_keep_groups_and_balance_bytes(spark):
    draw = random.Random(1)
    rows = [(i, "x" * draw.randint(1, 3000) + str(i % 700)) for i in range(900)] + [(1000 + i, "copy") for i in range(40)] + [(2000, None)]
    found = sharding.shard_documents(spark, spark.createDataFrame(rows, "doc_id long, text string"), 7, groups_per_task=200).toPandas()
    sums = found.groupby("shard")["size"].sum()
    assert len(found) == len(rows) and len(sums) == 7 and sums.max() - sums.min() < 100
    assert found[found["id"].between(1000, 1999)]["shard"].nunique() == 1
    assert all(sorted(x) == list(range(len(x))) for _, x in found.groupby("shard")["slot"])


def test_languages_are_told_apart(spark):
    other = "der alte fluss zieht an mühlen vorbei und trägt schiffe voller korn hinab zum stillen hafen".split()
    rows = [(i, prose(i), "en") for i in range(60)] + [(100 + i, " ".join(random.Random(i).choices(other, k=60)), "de") for i in range(60)]
    odd = [(300, None, "en"), (301, "12 !", "en"), (302, "", None)]
    odd += [(303, "❤️ 12", "en"), (304, "\u0301", "en")]
    docs = materialize(spark.createDataFrame(rows + odd, "doc_id long, text string, lang string"), "test-languages")
    models = language_id.fit(docs.where("doc_id % 3 > 0"))
    found = {x["id"]: x for x in language_id.identify(docs, models).collect()}
    assert all(found[i]["lang"] == lang and not found[i]["rejected"] for i, _, lang in rows)
    assert all(found[i]["lang"] == "und" and found[i]["score"] == 0 for i, _, _ in odd)
    assert {x["doc_id"] for x in language_id.keep_identified(docs, models).collect()} == {i for i, _, _ in rows}
    untaught = language_id.fit(docs.withColumn("lang", F.lit(None).cast("string")))
    assert language_id.keep_identified(docs, untaught).count() == len(rows + odd)


def test_an_odd_text_does_not_widen_the_rejection():
    import pyarrow as pa

    models = language_id.train_models({"en": [prose(i) for i in range(200)]})
    # One short labelled text in letters never seen.
    language_id.calibrate(models, [*((prose(1000 + i), "en") for i in range(200)), ("жщ", "en")])
    foreign = "kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan " * 3
    rejected = models.classify(pa.array([foreign, "mills", "a quiet harbour", prose(5000)]))[2]
    assert rejected.tolist() == [True, False, False, False]


def plain_cost(words, word, order, discount, alphabet):
    """Interpolated Kneser-Ney by its definition; ``^`` stands for the blank on either side of a word."""
    counts = [{} for _ in range(order + 1)]
    for n in range(1, order + 1):
        before = {}
        for number, x in enumerate(words):
            x = f"^{x}^"
            for i in range(len(x) - n + 1):
                # Below the highest order, a sequence counts once for each character before it.
                key = number, i
                if n < order and i:
                    key = x[i - 1]
                elif n == 1 and n < order:
                    key = None
                before.setdefault(x[i : i + n], set()).add(key)
        counts[n] = {gram: max(1, len(keys - {None})) for gram, keys in before.items()}

    def probability(context, c):
        if context is None:
            return 1 / alphabet
        lower = probability(context[1:] if context else None, c)
        follow = {gram: n for gram, n in counts[len(context) + 1].items() if gram[:-1] == context}
        if not follow:
            return lower
        total = sum(follow.values())
        return max(0, follow.get(context + c, 0) - discount) / total + discount * len(follow) / total * lower

    x = f"^{word}^"
    return -sum(np.log(probability(x[max(0, i - order + 1) : i], x[i])) for i in range(1, len(x)))


def test_costs_follow_from_the_definition():
    text = "abab abba baba aabb abba cab"
    models = language_id.train_models({"x": [text]}, order=3, discount=0.75, alphabet=1000)
    words = ["abba", "ab", "c", "cabab", "zab", "bz"]
    got = models.word_costs(pa.array(words))[0][:, 0]
    assert np.allclose(got, [plain_cost(text.split(), x, 3, 0.75, 1000) for x in words])


def test_viterbi_finds_the_best_labelling():
    draw = np.random.default_rng(0)
    row, number = np.repeat([0, 1, 2], [5, 1, 4]), np.concatenate([np.arange(5), [0], np.arange(4)])
    scores, moves = draw.normal(size=(10, 2)), draw.normal(size=(2, 2))
    got = quality_rules.viterbi(scores, moves, row, number)
    for text in range(3):
        at = np.flatnonzero(row == text)
        weigh = lambda x: sum(scores[i, k] for i, k in zip(at, x)) + sum(moves[a, b] for a, b in zip(x, x[1:]))
        assert tuple(got[at]) == max(itertools.product((0, 1), repeat=len(at)), key=weigh)


def test_quality_rules_learn_from_labels(spark, docs):
    good = [(i, "\n".join(prose(9 * i + k, 12).capitalize() + "." for k in range(6))) for i in range(60)]
    bad = [(100 + i, "\n".join(" | ".join(prose(9 * i + k, 12).split()) for k in range(6))) for i in range(60)]
    rows = spark.createDataFrame(good + bad, "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1) for i in range(30)] + [(100 + i, 0) for i in range(30)], "doc_id long, quality int")
    found = quality_rules.judge(rows, quality_rules.fit(rows, labels)).collect()
    assert np.mean([x["kept"] == (x["id"] < 100) for x in found if not x["base_failed"]]) > 0.95
    odd = {x["id"]: x for x in quality_rules.judge(docs, quality_rules.fit(docs, labels.limit(0))).collect()}
    assert odd[22]["n_words"] == 0 and odd[22]["base_failed"] and not odd[22]["kept"]
    assert odd[17]["n_words"] == 2 and odd[0]["word_chars"] == len(TEXTS[0].replace(" ", ""))


def test_empty_tables_give_empty_results(spark, empty):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    results = [
        exact_dedup.find_copies(spark, empty),
        near_dedup.near_duplicates(spark, empty),
        secret_scan.find_secrets(spark, empty),
        packing.pack_documents(spark, empty),
        language_id.identify(empty, language_id.fit(empty)),
        sharding.shard_documents(spark, empty, 4),
        byte_bpe.decode_documents(byte_bpe.encode_documents(empty)),
        quality_rules.judge(empty, quality_rules.fit(empty, labels)),
        token_files.read_token_files(token_files.write_token_files(empty, new_run_dir(spark, "test-none"))),
    ]
    assert [x.count() for x in results] == [0] * len(results)
