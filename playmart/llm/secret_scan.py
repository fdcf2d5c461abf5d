"""Secret scanning: patterns find candidates, a random forest removes false positives.

A candidate is a run of 16 or more of the characters that keys and tokens are
made of, or any value assigned to a credential's name, whatever its length and
characters: up to the closing quote, or without quotes up to white space. It is
taken with the text around it. The forest sees its length, the transitions
between kinds of characters, how much of it common words cover, the path (the
document's source) and the neighbouring words. It is trained from labelled
findings, and judges every candidate. Where none are given, it learns from the clear
cases among the candidates: a password, or a value of mixed characters
assigned to a credential's name, is a secret; variables and stand-ins there are
not, nor are plain words and plain numbers elsewhere.

A missing or empty text has no candidates. Equal candidates of one document are
one finding, judged by the place with the strongest evidence. Other columns of the table are not read
and may have any name.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.session import new_run_dir, stored_model

# Characters before a run that count as its neighbourhood.
BEFORE = 40
# The neighbourhood, and a run of 16 or more characters with up to two signs of padding.
SIGN = r"[A-Za-z0-9+/_\-]"
RUN = rf"(?s)(?<!{SIGN})(?={SIGN}{{16}})(?<=(^.{{0,{BEFORE - 1}}}|.{{{BEFORE}}}))({SIGN}{{16,}}+={{0,2}})(?!{SIGN})"
ASSIGNS = r"s?[\"']?\]?\s*+(?:=>|:=|=(?![=>])|:(?![:=]))\s*+"
PASSWORD = r"(?:passw(?:or)?d|passwd|pwd)"
# Names that credentials are assigned to, up to where the value or its quote begins.
NAMED = rf"(?i:(?:token|secret|{PASSWORD}|api[_-]?key|access[_-]?key|private[_-]?key|auth|credential){ASSIGNS})"
QUOTE = r"(?:\"{3}|'{3}|[\"'`])"
CREDENTIAL = rf"{NAMED}{QUOTE}?$"
ASSIGNED = r"[=:]\s*[\"']?$"
QUOTED = r"[\"']$"
# A closing quote is not followed by a letter or digit; otherwise the quote opens another text.
LITERALS = [r"\"{3}(?:(?!\"{3}).)*+\"{3}", r"'{3}(?:(?!'{3}).)*+'{3}"]
LITERALS += [rf"{x}(?:[^{x}\\]++|\\.)*+{x}(?![\p{{L}}\p{{N}}])" for x in "\"'`"]
# Signs that close a sentence, list or bracket do not belong to a value without quotes.
BARE = r"\S*[^\s,;.)\]}>\"'`]"
ASSIGNMENT = rf"(?s){NAMED}(?:{'|'.join(LITERALS)}|{BARE})"
# The same in parts: what leads up to the value, its quote, the value.
PARTS = rf"(?s)^({NAMED}({QUOTE})?+)(.*?)(?:\2)?\z"
# What stands for a secret in code and templates: constants, types, variables, calls, blanked values.
STAND_IN = (
    r"(?i)^(?:none|null|nil|undefined|true|false|str|string|bytes|\*+|x+|<[^<>]*>?|\$?\{.*|\$\(.*|\$[a-z_]+|%s|%\(.*"
    r"|[a-z_]+(?:\.[a-z_]+)+|[a-z_]+(?:\.[a-z_]+)*[(\[].*)$"
)
# Digits and signs that words and sentences do not have.
MIXED = r"[^\p{L}\p{M}\s'’.,_\-]"
FEATURES = [
    "length", "digits", "upper", "lower", "letter_digit", "case_changes", "distinct_share", "hex", "covered",
    "path_share", "assigned", "credential", "quoted", "word_before", "password", "mixed", "stand_in",
]


def candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str | None = "source") -> DataFrame:
    """id, text_key (a hash of the text), path, value and before (the text that leads up to it) of every candidate."""
    path = docs[path_col].cast("string") if path_col else F.lit(None).cast("string")
    text = docs[text_col]
    rows = docs.select(docs[id_col].cast("long").alias("id"), F.xxhash64(text).alias("text_key"), path.alias("path"), text.alias("text"))

    def place(value: Column, before: Column) -> Column:
        evidence = [before.rlike(x).alias(f"by_{i}") for i, x in enumerate((CREDENTIAL, ASSIGNED, QUOTED))]
        return F.struct(value.alias("value"), *evidence, before.alias("before"))

    def assigned(whole: Column) -> Column:
        return place(F.regexp_extract(whole, PARTS, 3), F.regexp_extract(whole, PARTS, 1))

    runs = F.zip_with(F.regexp_extract_all("text", F.lit(RUN), F.lit(2)), F.regexp_extract_all("text", F.lit(RUN), F.lit(1)), place)
    values = F.transform(F.regexp_extract_all("text", F.lit(ASSIGNMENT), F.lit(0)), assigned)
    # Equal values stand together, the place with the strongest evidence first; that one is kept.
    rows = rows.select("id", "text_key", "path", F.sort_array(F.concat(runs, values), asc=False).alias("places"))
    places = F.col("places")
    kept = F.filter(places, lambda x, i: (x["value"] != "") & ((i == 0) | (x["value"] != F.get(places, i - 1)["value"])))
    return rows.select("id", "text_key", "path", F.inline(kept)).drop("by_0", "by_1", "by_2")


def _parts(value: Column) -> Column:
    """The distinct runs of three characters in a value, in lower case."""
    return F.array_distinct(F.regexp_extract_all(F.lower(value), F.lit("(?s)(?=(...))"), F.lit(1)))


def _share(value: Column, pattern: str) -> Column:
    return F.length(F.regexp_replace(value, pattern, "")) / F.length(value)


def with_features(found: DataFrame, common: Column) -> DataFrame:
    """Add the features of each candidate. ``common`` is an array of common word parts."""
    value, before = F.col("value"), F.col("before")
    covered = F.size(F.array_intersect(_parts(value), common)) / F.greatest(F.size(_parts(value)), F.lit(1))
    return found.select(
        "*",
        F.length(value).cast("double").alias("length"),
        _share(value, "[^0-9]").alias("digits"),
        _share(value, "[^A-Z]").alias("upper"),
        _share(value, "[^a-z]").alias("lower"),
        F.regexp_count(value, F.lit("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])")).cast("double").alias("letter_digit"),
        F.regexp_count(value, F.lit("[a-z](?=[A-Z])|[A-Z](?=[a-z])")).cast("double").alias("case_changes"),
        (F.size(F.array_distinct(F.split(value, ""))) / F.length(value)).alias("distinct_share"),
        value.rlike("^([0-9a-f]+|[0-9A-F]+)$").cast("double").alias("hex"),
        covered.alias("covered"),
        before.rlike(ASSIGNED).cast("double").alias("assigned"),
        before.rlike(CREDENTIAL).cast("double").alias("credential"),
        before.rlike(QUOTED).cast("double").alias("quoted"),
        before.rlike(r"\p{L}{2,}[^\p{L}]{0,3}$").cast("double").alias("word_before"),
        before.rlike(rf"(?i){PASSWORD}{ASSIGNS}{QUOTE}?$").cast("double").alias("password"),
        value.rlike(MIXED).cast("double").alias("mixed"),
        value.rlike(STAND_IN).cast("double").alias("stand_in"),
    )


def clear_label() -> Column:
    """1 or 0 for candidates whose label is plain from their form and place, NULL for others."""
    value, before, named = F.col("value"), F.col("before"), F.col("credential") == 1
    mixed = F.col("mixed") == 1
    password = (F.col("password") == 1) & (mixed | before.rlike(f"{QUOTE}$"))
    plain = (F.col("digits") == 0) | (F.col("digits") == 1)
    return (
        F.when(named & (F.col("stand_in") == 1), 0.0)
        .when(named & (password | (mixed & value.rlike(r"\p{L}"))), 1.0)
        .when(~named & plain, 0.0)
    )


def train(labelled: DataFrame, per_label: int = 5000, trees: int = 20, depth: int = 6) -> RandomForestClassificationModel | None:
    """A forest from rows with features and ``secret``; up to ``per_label`` of each label, drawn by a hash.

    None if only one label occurs.
    """
    sizes = {x["secret"]: x["count"] for x in labelled.groupBy("secret").count().collect()}
    if len(sizes) < 2:
        return None
    share = F.when(F.col("secret") == 1, min(1.0, per_label / sizes[1.0])).otherwise(min(1.0, per_label / sizes[0.0]))
    drawn = labelled.where(F.pmod(F.xxhash64("value", "id"), F.lit(1_000_003)) <= share * 1_000_003)
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(drawn).select("features", "secret")
    forest = RandomForestClassifier(featuresCol="features", labelCol="secret", numTrees=trees, maxDepth=depth, seed=7)
    return stored_model(labelled.sparkSession, forest.fit(rows), "secret-model")


def common_parts(found: DataFrame, most: int = 400) -> list[str]:
    """The three-letter parts that most candidates made of letters share: a small dictionary of the corpus's words."""
    counted = found.where(~F.col("value").rlike("[0-9]")).select(F.explode(_parts(F.col("value"))).alias("part")).groupBy("part").count()
    return [x["part"] for x in counted.orderBy(F.desc("count"), "part").limit(most).collect()]


def find_secrets(
    spark: SparkSession,
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    path_col: str | None = "source",
    labelled: DataFrame | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """id, path, value, probability and secret for every candidate.

    ``labelled`` are known findings with id, path, value, before and secret (1.0 or 0.0).
    """
    return _judged(spark, candidates(docs, id_col, text_col, path_col), labelled, threshold).drop("text_key")


def _judged(spark: SparkSession, places: DataFrame, labelled: DataFrame | None = None, threshold: float = 0.5) -> DataFrame:
    """The candidates with probability and secret."""
    folder = new_run_dir(spark, "secret-scan")
    places.write.parquet(f"{folder}/candidates")
    found = spark.read.parquet(f"{folder}/candidates")
    dictionary = F.array(*[F.lit(x) for x in common_parts(found)]).cast("array<string>")
    with_features(found, dictionary).write.parquet(f"{folder}/features")
    if labelled is None:
        known = spark.read.parquet(f"{folder}/features").withColumn("secret", clear_label()).where("secret is not null")
    else:
        known = with_features(labelled, dictionary)
    # How often known findings under a path are secrets, drawn towards one half where there are few.
    paths = known.groupBy("path").agg(((F.sum("secret") + 1) / (F.count("secret") + 2)).alias("path_share"))
    paths.write.parquet(f"{folder}/paths")
    paths = spark.read.parquet(f"{folder}/paths").withColumnRenamed("path", "_path")

    def placed(df: DataFrame) -> DataFrame:
        joined = df.join(paths, df["path"].eqNullSafe(paths["_path"]), "left").drop("_path")
        return joined.withColumn("path_share", F.coalesce("path_share", F.lit(0.5)))

    model = train(placed(known))
    rows = placed(spark.read.parquet(f"{folder}/features"))
    if model is None:
        probability = F.col("credential")
        scored = rows.withColumn("probability", probability)
    else:
        scored = model.transform(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows).drop("probability"))
        scored = scored.withColumn("probability", vector_to_array("probability")[1])
    return scored.select("id", "text_key", "path", "value", "probability", (F.col("probability") >= threshold).alias("secret"))


def _mask_value(text: Column, value: Column, mask: str) -> Column:
    """``text`` with a secret masked: a long one everywhere, a short one where it stands by itself.

    A short one that is a plain word is masked only where it is assigned to a credential's name.
    """
    literal = F.concat(F.lit(r"\Q"), F.replace(value, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E(?![\p{L}\p{N}])"))
    by_itself = F.concat(F.lit(r"(?<![\p{L}\p{N}])"), literal)
    where_named = F.concat(F.lit(f"(?<lead>{NAMED}{QUOTE}?)"), literal)
    new = mask.replace("\\", r"\\").replace("$", r"\$")
    return (
        F.when(F.length(value) >= 16, F.replace(text, value, F.lit(mask)))
        .when(value.rlike(MIXED), F.regexp_replace(text, by_itself, F.lit(new)))
        .otherwise(F.regexp_replace(text, where_named, F.lit("${lead}" + new)))
    )


def redact(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str | None = "source", mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in the text replaced by ``mask``; all rows and columns stay."""
    secrets = _judged(spark, candidates(docs, id_col, text_col, path_col)).where("secret")
    # A text's own secrets, whatever its identifier; longest first, so that none is cut by a shorter one inside it.
    listed = secrets.groupBy(F.col("text_key").alias("_key")).agg(F.collect_set("value").alias("_values"))
    listed = listed.withColumn("_values", F.reverse(F.array_sort(F.transform("_values", lambda x: F.struct(F.length(x).alias("n"), x.alias("value"))))))
    joined = docs.join(listed, F.xxhash64(docs[text_col]) == listed["_key"], "left")
    masked = F.aggregate("_values", docs[text_col], lambda text, x: _mask_value(text, x["value"], mask))
    text = F.when(F.col("_values").isNull(), docs[text_col]).otherwise(masked)
    return joined.select(*[text.alias(x) if x == text_col else docs[x] for x in docs.columns])
