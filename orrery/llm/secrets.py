"""Secrets in texts: candidate strings, and a random forest that removes false positives.

All work on texts is done with Spark's own functions.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orrery.llm.common import saved, table

#: Words before a value that say it is secret, and words that say it is not.
SECRET_WORDS = "token|passw(?:or)?d|passwd|pwd|secret|api_?key|access_?key|auth|bearer|credential|private"
PLAIN_WORDS = "commit|sha|md5|checksum|digest|hash|uuid|guid|etag|revision|isbn|phone|tel|order|invoice|example"
#: A name that ends in a secret word, as in db_password, secret_key or token2.
SECRET_NAME = rf"(?:{SECRET_WORDS})s?(?:[_-]?(?:key|[0-9]{{1,4}}))?"
#: Keys in the formats of their vendors.
VENDOR_KEY = (r"(?<![A-Za-z0-9])(?:(?:AKIA|ASIA)[A-Z0-9]{16}(?![A-Za-z0-9])|gh[pousr]_[A-Za-z0-9]{36,}+"
              r"|sk_live_[A-Za-z0-9]++|xox[abprs]-[A-Za-z0-9-]++|AIza[A-Za-z0-9_-]{35}(?![A-Za-z0-9_-]))")
#: Any value assigned to a secret name: up to its closing quote or, without quotes, to white space, the
#: next parameter, a closing tag or the punctuation behind it.
ASSIGNED = (r"""(?<=[=:> \t"'`])(?=[^\s=:>"'`])(?<=[=:]>?[ \t]{0,9}["'`]?)"""
            rf"""(?<=(?i:{SECRET_NAME})["'\]]{{0,2}}[ \t]{{0,9}}[=:]{{1,2}}>?[ \t]{{0,9}}["'`]?)"""
            r"""(?:(?<=")[^"\\\r\n]*+(?:\\.[^"\\\r\n]*+)*+(?=")|(?<=')[^'\\\r\n]*+(?:\\.[^'\\\r\n]*+)*+(?=')"""
            r"""|(?:(?![&;,][\w.-]{1,40}=|</|["'`,;.)\]}]{1,9}(?:\s|$))\S)++)""")
#: A run of at least 12 key characters with a digit among them.  A vendor's key in it stands alone, and
#: a secret name is none if a value is assigned to it.
KEY_RUN = (rf"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?![\w-]*(?i:{SECRET_NAME})[ \t]{{0,9}}[=:][^=])(?:(?!{VENDOR_KEY})[A-Za-z0-9+/_-]){{12,}}+={{0,2}}")
CANDIDATE = f"{ASSIGNED}|{VENDOR_KEY}|{KEY_RUN}"
#: Frequent parts of names and words that random strings seldom hold.
DICTIONARY = ("the|and|ing|tion|for|with|test|user|name|file|data|page|home|image|index|example|sample|"
              "http|www|com|org|net|html|mail|version|build|release|src|lib|bin|usr|var|tmp")
FEATURES = ["length", "digits", "capitals", "hex", "transitions", "letter_pairs", "dictionary", "path",
            "secret_word", "plain_word", "assigned", "quoted", "signs", "spaced", "sentence"]


def split_at_candidates(docs: DataFrame) -> DataFrame:
    """One row per candidate: its text is ``before`` and ``value``; the last row holds the rest.

    ``row`` tells the texts apart, also those with equal ids; ``pos`` counts from 0.
    """
    found = F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0))
    parts = docs.withColumn("value", found).filter(F.size("value") > 0).select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
        F.arrays_zip(F.split("text", CANDIDATE, -1).alias("before"), "value").alias("parts"))
    return parts.select("row", "doc_id", F.posexplode("parts")).select("row", "doc_id", "pos", "col.*")


def with_features(parts: DataFrame) -> DataFrame:
    """Add the features of every candidate, and ``start``, its place in the text (from 0)."""
    order = Window.partitionBy("row").orderBy("pos")
    here = F.length("before") + F.coalesce(F.length("value"), F.lit(0))
    value = F.col("value")
    # What stands before goes on into the last candidate, as in 'auth: Bearer' before a token.
    near = F.lower(F.right(F.concat(F.coalesce(F.lag("value").over(order), F.lit("")), "before"), F.lit(60)))
    share = lambda pattern: F.regexp_count(value, F.lit(pattern)) / F.length(value)
    flag = lambda condition: condition.cast("double")
    after = F.left(F.lead("before").over(order), F.lit(1))
    return parts.select(
        "*", (F.sum(here).over(order) - F.coalesce(F.length("value"), F.lit(0))).alias("start"),
        F.length(value).cast("double").alias("length"), share("[0-9]").alias("digits"),
        share("[A-Z]").alias("capitals"), share("[0-9a-f]").alias("hex"),
        share("(?<=[a-z])[A-Z0-9]|(?<=[0-9])[A-Za-z]|(?<=[A-Z])[0-9]").alias("transitions"),
        share("(?i)(?<=[aeiou])[b-df-hj-np-tv-z]|(?<=[b-df-hj-np-tv-z])[aeiou]").alias("letter_pairs"),
        (1 - F.length(F.regexp_replace(F.lower(value), DICTIONARY, "")) / F.length(value)).alias("dictionary"),
        flag(value.contains("/") | F.right("before", F.lit(1)).isin("/", ".", "@")
             | F.coalesce(after.isin("/", ".", "@"), F.lit(False))).alias("path"),
        flag(near.rlike(rf"{SECRET_NAME}\W{{0,25}}$")).alias("secret_word"),
        flag(near.rlike(rf"\b({PLAIN_WORDS})\W{{0,12}}$")).alias("plain_word"),
        flag(near.rlike(r"[=:]>?\s*[\"'`]?$")).alias("assigned"),
        flag(F.right("before", F.lit(1)).isin('"', "'")).alias("quoted"), share("[^A-Za-z0-9]").alias("signs"),
        flag(near.rlike(r"\s$")).alias("spaced"),
        flag(F.coalesce(F.lead("before").over(order), F.lit("")).rlike("^,? [A-Za-z]+")).alias("sentence"))


#: Made-up findings to begin with: a line, its value in place of {}, and whether that is a secret.  Values
#: are made from a number: h hexadecimal digits, k letters and digits, u capitals and digits,
#: d digits, p a password with signs, w a word.
EXAMPLES = [
    ('token = "{}"', "h40", 1), ("auth_token: {}", "h32", 1), ('"api_key": "{}"', "k24", 1), ("API_KEY={}", "k32", 1),
    ('"password": "{}"', "p10", 1), ("password = '{}'", "p7", 1), ("db_password={}", "p12", 1), ("pwd: {}", "p9", 1),
    ('secret: "{}"', "w8", 1), ("passwd='{}'", "w6", 1), ("?token={}&page=2", "p6", 1), ("Authorization: Bearer {}", "k40", 1),
    ("private_key={} and then", "k28", 1), ("we use AKIA{} there", "u16", 1), ("key ghp_{} works", "k36", 1),
    ("sk_live_{}", "k24", 1), ("token {} was sent", "h40", 1), ("PWD: '{}'", "w9", 1), ("main_password={}", "p3", 1),
    ("commit {}", "h40", 0), ("sha256: {}", "h64", 0), ("md5={}", "h32", 0), ("checksum {} of it", "h40", 0),
    ('revision "{}"', "h40", 0), ("the file {} is there", "h32", 0), ("order {}", "d14", 0), ("call {} now", "d16", 0),
    ("see /usr/lib/{}-release-2024/main", "w8", 0), ("https://example.org/page/{}-2024-05-image", "w7", 0),
    ("uuid: {}", "h32", 0), ("etag={}", "k24", 0), ("data_{}_2024_05_version", "w6", 0), ("id {} of", "d12", 0),
    ("The secret: {} kind to people", "w2", 0), ("the secret: {} hard and rest", "w4", 0), ("Password: {} by mail", "w8", 0),
    ("token: {}, which is new", "w6", 0), ("private: {} only", "w7", 0), ("My secret = {} and water", "w5", 0),
    ("password = ${{{}}}", "w8", 0), ("token=<{}>", "w5", 0), ("auth: {} is needed here", "w5", 0)]


def example_findings(spark: SparkSession, variants: int = 60) -> DataFrame:
    """Labelled lines (``text``, ``secret``) made from :data:`EXAMPLES`, each with ``variants`` values.

    They only get a new installation going; lines from one's own reviews serve better.
    """
    rows = [(text, kind[0], int(kind[1:]), secret) for text, kind, secret in EXAMPLES]
    seed = lambda part: F.sha2(F.concat_ws(" ", F.lit(part), "line", "n"), 256)
    coded = F.regexp_replace(F.concat(*(F.base64(F.unhex(seed(p))) for p in ("a", "b"))), "[^A-Za-z0-9]", "")
    syllables = F.array(*map(F.lit, "ka lo mi ne tu ras be der on ing ter sa".split()))
    word = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(12)), lambda i: F.element_at(
        syllables, (F.conv(F.substring(seed("w"), i * 3, F.lit(3)), 16, 10).cast("int") % 12 + 1))), "")
    made = {"h": F.concat(seed("h")), "k": coded, "u": F.upper(coded), "w": word,
            "d": F.translate(seed("d"), "abcdef", "123456"),
            "p": F.concat(F.substring(word, 1, 2), F.translate(seed("p"), "0123456789", "!&#%+Kx9Qz"))}
    value = F.coalesce(*(F.when(F.col("kind") == k, v) for k, v in made.items()))
    line = F.regexp_replace(F.regexp_replace("line", r"\{\{", "{"), r"\}\}\}", "}}")
    return (spark.createDataFrame(rows, "line string, kind string, size int, secret int")
            .withColumn("n", F.explode(F.sequence(F.lit(0), F.lit(variants - 1))))
            .select(F.replace(line, F.lit("{}"), F.left(value, F.col("size"))).alias("text"), "secret"))


def training_sample(labelled: DataFrame, most_findings: int) -> DataFrame:
    """At most ``most_findings`` different findings, half of each label, in the order of a hash of the value.

    Findings with the same value and features count once, so a secret in many copies takes one place.
    """
    part = lambda label: (labelled.filter(F.col("label") == label).select("label", *FEATURES, "value").distinct()
                          .orderBy(F.xxhash64("value")).limit(most_findings // 2))
    return part(0.0).union(part(1.0))


def fit_forest(findings: DataFrame, most_findings: int = 20_000, trees: int = 40, depth: int = 8
               ) -> RandomForestClassificationModel | None:
    """Train on labelled findings: ``text``, a line or passage, and ``secret``, 1 if it holds one and 0 if not.

    All candidate strings of a text take its label, so a text should hold just one.  Rows with a
    null take no part.  None if there are findings of one label at most.
    """
    lines = findings.filter("text IS NOT NULL AND secret IS NOT NULL").select(
        F.col("secret").cast("long").alias("doc_id"), "text")
    labelled = (with_features(split_at_candidates(lines)).filter("value IS NOT NULL")
                .withColumn("label", F.col("doc_id").cast("double")))
    sample = training_sample(labelled, most_findings).persist()
    try:
        if sample.select("label").distinct().count() < 2:
            return None
        vectors = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep")
        return RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=42).fit(vectors.transform(sample))
    finally:
        sample.unpersist()


def judge(found: DataFrame, model: RandomForestClassificationModel | None, least: float = 0.5) -> DataFrame:
    """Add ``probability`` and ``secret``.  Without a model nothing is ruled out: every candidate counts."""
    if model is None:
        return found.withColumn("probability", F.lit(1.0)).withColumn("secret", F.lit(True))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep").transform(found)
    return (model.transform(vectors).withColumn("probability", vector_to_array("probability")[1])
            .withColumn("secret", F.col("probability") >= least).drop("features", "rawPrediction", "prediction"))


def _judged(docs: DataFrame, findings: DataFrame | None) -> DataFrame:
    """Candidates of all texts with the verdict of a forest trained on labelled findings."""
    model = fit_forest(example_findings(docs.sparkSession) if findings is None else findings)
    parts = saved(with_features(split_at_candidates(docs)), "secrets")
    return judge(parts.filter("value IS NOT NULL"), model).select(
        "row", "doc_id", "pos", "start", "value", "probability", "secret")


def find_secrets(docs: DataFrame, findings: DataFrame | None = None) -> DataFrame:
    """Every candidate string of the texts: doc_id, start, length, a digest, probability, secret.

    ``findings`` are labelled lines as :func:`fit_forest` takes them, by default made-up ones.
    A null text has no candidates.  The value itself is not returned, as reports get around.
    """
    return _judged(docs, findings).select("doc_id", "start", F.length("value").alias("length"),
                                          F.sha2("value", 256).alias("value_sha256"), "probability", "secret")


def mask_secrets(docs: DataFrame, mask: str = "[secret]", findings: DataFrame | None = None) -> DataFrame:
    """The rows of ``docs`` with every secret in ``text`` replaced by ``mask``."""
    secrets = _judged(docs, findings).filter("secret").select("value").distinct()
    # Values are compared whole, so a secret goes from every text that holds it; equal texts
    # share a key, and a value that a text does not hold changes nothing in it.
    key, found = F.xxhash64("text"), F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0))
    hits = (docs.select(key.alias("-key"), F.explode(found).alias("value")).join(secrets, "value")
            .groupBy("-key").agg(F.collect_set("value").alias("-secrets")))
    clean = F.zip_with(
        F.split("text", CANDIDATE, -1), found, lambda before, value: F.concat(
            before, F.when(F.array_contains("-secrets", value), F.lit(mask)).otherwise(F.coalesce(value, F.lit("")))))
    return (docs.withColumn("-key", key).join(hits, "-key", "left")
            .withColumn("text", F.when(F.col("-secrets").isNotNull(), F.concat_ws("", clean)).otherwise(F.col("text")))
            .drop("-key", "-secrets"))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Secret candidates of the whole ``documents`` table with their verdicts."""
    return find_secrets(table(spark, folder, "documents"))
