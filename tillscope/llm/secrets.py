"""Credentials in texts: a broad search, then a random forest that removes false positives.

Any long run of letters and digits could be a credential, and so could whatever is
assigned to a name such as "password". The forest judges each by its length,
its changes between letters, capitals and digits, how much of it is ordinary words, the
path it was found under and the words beside it. Only DataFrame functions and Spark's
own trees are used.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.storage import materialize

RUN = "[A-Za-z0-9+/_-]"
LONG = RUN + "{12,}"
NAMES = "(?i)pass|pwd|secret|token|api|auth|cred|key"
NAMED = f"(?:{NAMES})[^=:,;&?@]{{0,60}}[=:]+[^A-Za-z0-9=:,;&]*"  # a telling name and its "=" or ":"
QUOTES = "\"'`"
# Marks that belong to a value only if more of it follows; "&", "," and ";" may also lead to the next name.
ENDS = rf"[.:)}}\]>](?![.,;:&)}}\]>{QUOTES}]{{0,8}}(?:\s|$))|[,;&](?![^=:\s]{{0,60}}[=:]|[.,;:&)}}\]>{QUOTES}]{{0,8}}(?:\s|$))"
# A value given to a telling name, symbols included: all between two quotes, or else up to the end of the word or the next name.
WHOLE = rf"(?:(?<=[{QUOTES}])[^\s{QUOTES}]+(?=[{QUOTES}])|(?:[^\s{QUOTES}.,;:&)}}\]>]|{ENDS})+)"
GIVEN = rf"(?<=[=:][{QUOTES}(\[{{<]{{0,3}})(?<=(?:{NAMES})[^=:,;&?@]{{0,60}}[=:]{{1,3}}[{QUOTES}(\[{{<]{{0,3}})(?![{QUOTES}(\[{{<=:]|(?:{NAMES})[^=:\s]{{0,60}}[=:])"
NAME_BEFORE = "    key="  # stands for a telling name in the words before; the blanks keep it from being taken for a value
# What lies before a value, and the value: one given to a telling name, a long run, or any run that starts the word or follows "=" or ":".
PIECE = rf"(?s)\G(.*?)((?:{GIVEN}{WHOLE}|{LONG}|(?<=(?:^|[=:])[^A-Za-z0-9]{{0,3}}){RUN}+)(?:={{1,2}}(?![\"']?[A-Za-z0-9=]))?)"
TRIAL = r"(?i)test|example|sample|mock|fixture|docs?/"
FEATURES = ("length", "changes", "digits", "capitals", "variety", "coverage", "hint", "assigned", "trial")
BROADCAST_WORDS, COMMON = 200_000, 5


def _values(texts: DataFrame) -> DataFrame:
    """Every value of ``words`` that is long and has digits, or follows a telling name, with its place and the text ``nearby`` before it."""
    word = lambda i: F.coalesce(F.get("words", i), F.lit(""))
    before = lambda i: F.concat_ws(" ", word(i - 2), word(i - 1), F.lit(""))
    able = lambda i: word(i).rlike("[0-9]") & word(i).rlike(LONG) | F.concat(before(i), word(i)).rlike("[=:]") & F.concat(before(i), word(i)).rlike(NAMED)
    at = F.filter(F.sequence(F.lit(0), F.size("words") - 1), able)
    around = F.transform(at, lambda i: F.struct(i.alias("position"), word(i).alias("word"), before(i).alias("before")))
    found = texts.select("doc_id", "path", F.explode(around).alias("f")).select("doc_id", "path", "f.*")
    found = found.withColumn("lead", F.when(F.col("before").rlike(NAMED + "$"), NAME_BEFORE).otherwise(""))
    part = lambda group: F.regexp_extract_all(F.concat("lead", "word"), F.lit(PIECE), F.lit(group))
    found = found.select("doc_id", "path", "position", "before", "lead", part(0).alias("pieces"), part(1).alias("gaps"), part(2).alias("values"))
    ends = F.aggregate("pieces", F.array(-F.length("lead")), lambda done, p: F.array_append(done, F.element_at(done, -1) + F.length(p)))
    pieces = F.transform("values", lambda v, k: F.struct(
        v.alias("value"), (F.get("ends", k) + F.length(F.get("gaps", k))).alias("offset"),
        F.when(k == 0, F.concat("before", F.substring(F.get("gaps", k), F.length("lead") + 1, F.length(F.get("gaps", k)))))
        .otherwise(F.concat(F.get("pieces", k - 1), F.get("gaps", k))).alias("nearby")))
    found = found.withColumn("ends", ends).select("doc_id", "path", "position", F.explode(pieces).alias("v")).select("doc_id", "path", "position", "v.*")
    found = found.withColumn("named", F.col("nearby").rlike(NAMED + "$"))
    return found.where(F.col("named") | F.col("value").rlike("[0-9]") & F.col("value").rlike(LONG))


def _common(docs: DataFrame, needed: DataFrame) -> DataFrame:
    """Each ``run`` of ``needed`` that is a whole word in several different texts.

    Letters within a longer value are no word, nor is a value after a telling name. Every
    text marks one of 64 bits by its hash, so copies of a text count once.
    """
    text = F.regexp_replace("text", NAMED + WHOLE, " ")
    spoken = docs.select(F.expr("shiftleft(1L, cast(pmod(xxhash64(text), 64) as int))").alias("bit"), F.explode(F.split(F.lower(text), r"[^\p{L}0-9+/_=-]+")).alias("run"))
    return spoken.join(needed, "run").groupBy("run").agg(F.bit_count(F.bit_or("bit")).alias("texts")).where(F.col("texts") >= COMMON).select("run")


def findings(docs: DataFrame, path: str) -> DataFrame:
    """All values that could be credentials, with ``doc_id``, ``position`` (word number from 0), ``offset`` in the word, ``value``, ``named`` and ``FEATURES``.

    ``path`` names the column that says where a document comes from. ``named`` values directly
    follow a name such as "password" and "=" or ":", and keep their symbols. Null texts have
    no findings, and repeated documents repeat theirs. Texts of any length are read whole.
    """
    texts = docs.where(F.col("text").rlike("[0-9=:]")).select("doc_id", F.coalesce(F.col(path).cast("string"), F.lit("")).alias("path"), F.split("text", r"\s+").alias("words"))
    found = materialize(_values(texts))

    runs = F.regexp_extract_all(F.lower("value"), F.lit("([a-z]{4,}|^[a-z]+$)"))
    needed = found.select(F.explode(runs).alias("run")).distinct()
    if needed.count() <= BROADCAST_WORDS:
        needed = F.broadcast(needed)
    covered = found.select("value", F.explode(runs).alias("run")).distinct().join(_common(docs, needed), "run").groupBy("value").agg(F.sum(F.length("run")).alias("covered"))

    size = F.length("value")
    share = lambda kind: F.length(F.regexp_replace("value", f"[^{kind}]", "")) / size
    nearby = F.col("nearby")
    return found.join(covered, "value", "left").select(
        "doc_id", "position", "offset", "value", "named", size.cast("double").alias("length"),
        (F.regexp_count("value", F.lit("(?<=[a-z])[^a-z]|(?<=[A-Z])[^A-Z]|(?<=[0-9])[^0-9]")) / size).alias("changes"),
        share("0-9").alias("digits"), share("A-Z").alias("capitals"),
        (F.size(F.array_distinct(F.split("value", ""))) / size).alias("variety"),
        F.coalesce(F.col("covered") / size, F.lit(0.0)).alias("coverage"),
        nearby.rlike(NAMES).cast("double").alias("hint"), nearby.rlike("[=:]").cast("double").alias("assigned"),
        F.col("path").rlike(TRIAL).cast("double").alias("trial"))


def settled(found: DataFrame) -> DataFrame:
    """The findings whose form alone decides them, with ``label``: 1 for known key formats and assigned hexadecimal keys, 0 for plain numbers and words that no telling name precedes."""
    value = F.col("value")
    secret = value.rlike("^AKIA[0-9A-Z]{16}$|^gh[pousr]_[A-Za-z0-9]{36}$|^xox[abprs]-") | (F.col("hint") * F.col("assigned") > 0) & value.rlike("^[0-9a-f]{16,}$")
    harmless = ~F.col("named") & (value.rlike("^[0-9_/+-]+$") | (F.col("coverage") > 0.6))
    return found.withColumn("label", F.when(secret, 1.0).when(harmless, 0.0)).where("label is not null")


def judge(found: DataFrame, labelled: DataFrame, trees: int = 20, depth: int = 6) -> DataFrame:
    """``found`` with ``score``, the forest's probability that a finding is a credential.

    The forest learns from ``labelled`` findings (``FEATURES`` and ``label``). With one
    class only, or none, nothing can be removed and every score is 1.
    """
    if labelled.select("label").distinct().count() < 2:
        return found.withColumn("score", F.lit(1.0))
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="_features")
    forest = RandomForestClassifier(featuresCol="_features", labelCol="label", numTrees=trees, maxDepth=depth, seed=1)
    model = forest.fit(vectors.transform(labelled).select("_features", "label"))
    return model.transform(vectors.transform(found)).withColumn("score", vector_to_array("probability")[1]).select(*found.columns, "score")
