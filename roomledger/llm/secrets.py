"""Credentials in texts, with false positives removed by a random forest.

Long runs of key-like characters are candidates, and so is whatever is assigned
to a password, token or the like.  A forest judges each by its length, how often
its characters change class, how much of it dictionary words cover, the path it
was found in and the words before it.  It learns from labelled findings; without
any, those whose format settles the matter serve.  Everything runs inside the JVM.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomledger.llm.common import carried, pinned, text_key

#: Labelled findings a forest is trained on at most; more are sampled by hash.
MAX_TRAINING_FINDINGS = 50_000
#: A finding is a secret from this probability.
THRESHOLD = 0.5
REPLACEMENT = "[secret]"

#: Where a value is assigned: "password=", "token": ", "Secret => '" and the like.
_ASSIGNMENT = (r"(?i:pass(?:word|wd|phrase)?|pwd|secret(?:[_-]?key)?|token|api[_-]?key|access[_-]?key|auth|credentials?"
               r"|bearer)[\\\"'`\])]{0,3}\s{0,8}(?:=>|:=|={1,3}|:)(?:\*\*)?\s{0,8}[\"'`]?")
#: An assigned value: up to its closing quote, or else up to white space, without the
#: punctuation that ends it or the next assignment after a comma, semicolon or ampersand.
_ASSIGNED_VALUE = (
    # Cheap tests first: few places follow an operator.
    r"(?=[^\s=>\"'`])(?!\*\*\s)(?<=[\s=:>*\"'`])(?<=[=:>](?:\*\*)?\s{0,8}[\"'`]?)(?<=" + _ASSIGNMENT + ")"
    r"(?:(?<=\")[^\"\\\r\n]*+(?:\\.[^\"\\\r\n]*+)*+(?=\")|(?<=')[^'\\\r\n]*+(?:\\.[^'\\\r\n]*+)*+(?=')"
    r"|(?:(?![.,;:)\]}>\"'`]*(?:\s|\z)|[,;&][\"']?[\w-]+[\"']?[=:])\S)++)")
#: A whole run of at least 16 key-like characters.
_KEY_RUN = r"(?<![A-Za-z0-9+/_\-])[A-Za-z0-9+/_\-]{16,}+=*"
_VALUE = f"{_ASSIGNED_VALUE}|{_KEY_RUN}"
#: Characters before a candidate in which a word like "password" is looked for.
_CONTEXT_CHARS = 48
#: Words that occur in identifiers, file names and addresses rather than in keys.
DICTIONARY = ("about", "account", "article", "blog", "class", "config", "content", "data", "default",
              "document", "example", "file", "format", "home", "html", "http", "image", "index", "item",
              "list", "message", "name", "number", "option", "order", "page", "product", "report", "result",
              "sample", "service", "string", "system", "table", "test", "text", "time", "type", "update",
              "user", "value", "version", "with")
#: Words before a credential.
_ASSIGNED = r"(?i)(pass(word|wd|phrase)?|pwd|secret([_-]?key)?|token|api[_-]?key|access[_-]?key|auth|credentials?|bearer)\W*$"
#: Paths whose keys are mostly made up.
_MADE_UP_PATH = r"(?i)(test|example|sample|demo|fixture|doc)"
#: Formats that only credentials have: cloud access keys, code-hosting and chat tokens.
_CERTAIN = r"^(AKIA[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}|AIza[A-Za-z0-9_\-]{35})$"
#: Numbers, dates and universally unique ids.
_HARMLESS = r"^([0-9_\-]+|[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12})$"
#: What stands for a value that is elsewhere or missing: types, variables, calls and masks.
_PLACEHOLDER = (r"^((?i:none|null|nil|true|false|undefined|str|string|bytes|bool|int|required|optional)|[*.xX]+|<.*>"
                r"|\$\{.*|\$\(.*|\{\{.*|%[sdr]|[A-Za-z_][\w.]*\(.*\))$")
#: A value that is replaced wherever its text repeats it; others may be ordinary words.
_TELLING = r"^(?=.*[0-9]).{8,}$|^\S{16,}$"

FEATURES = ("length", "transitions", "digit_share", "dictionary_share", "assigned", "made_up_path")


def _parts(text: Column) -> Column:
    """The candidates ``found`` in a text and the ``gaps`` around them, one more than candidates."""
    return F.struct(F.regexp_extract_all(text, F.lit(_VALUE), F.lit(0)).alias("found"),
                    F.split(text, _VALUE, -1).alias("gaps"))


def _candidates(text: Column) -> Column:
    """Every candidate of a text, in order, as ``struct<place, secret, before>``.

    ``before`` ends where the candidate starts, and may hold other candidates.
    """
    def placed(part: Column) -> Column:
        def before(i: Column) -> Column:
            last = F.when(i > 0, F.concat(F.get(part.gaps, i - 1), F.get(part.found, i - 1))).otherwise("")
            return F.right(F.concat(last, F.get(part.gaps, i)), F.lit(_CONTEXT_CHARS))
        return F.transform(part.found, lambda value, i: F.struct(
            i.alias("place"), value.alias("secret"), before(i).alias("before")))

    # The parts are bound once as a lambda variable; a column would be computed for each use.
    return F.transform(F.array(_parts(text)), placed)[0]


def find_candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """Candidate secrets: ``doc_id, text_key, place, secret`` and the ``FEATURES``.

    A candidate that isn't assigned to anything holds at least one digit.
    ``text_key`` is a hash of the text, ``place`` counts the text's matches.
    NULL and empty texts have no candidates.
    """
    found = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.col(path).cast("string").alias("path"),
                        F.explode(_candidates(F.col("text"))).alias("found"))
    placed = found.select("doc_id", "text_key", "path", "found.*")
    value = F.col("secret")
    covered = F.length(F.regexp_replace(F.lower(value), "|".join(DICTIONARY), ""))
    return placed.where(value.rlike("[0-9]") | F.col("before").rlike(f"{_ASSIGNMENT}$")).select(
        "doc_id", "text_key", "place", "secret",
        F.length(value).cast("double").alias("length"),
        (F.regexp_count(value, F.lit("[0-9](?=[^0-9])|[a-z](?=[^a-z])|[A-Z](?=[^A-Z])")) / F.length(value))
        .alias("transitions"),
        (F.regexp_count(value, F.lit("[0-9]")) / F.length(value)).alias("digit_share"),
        (1 - covered / F.length(value)).alias("dictionary_share"),
        F.col("before").rlike(_ASSIGNED).cast("double").alias("assigned"),
        F.coalesce(F.col("path").rlike(_MADE_UP_PATH).cast("double"), F.lit(0.0)).alias("made_up_path"))


def label_by_format(findings: DataFrame) -> DataFrame:
    """Findings whose format or assignment settles what they are, with ``label`` 1 or 0.

    A short number may be a password or a setting; if one is assigned, nothing is settled.
    """
    value = F.col("secret")
    short_number = value.rlike(_HARMLESS) & (F.length(value) < 16)
    label: Column = (F.when(short_number, None)
                     .when(value.rlike(_HARMLESS) | value.rlike(_PLACEHOLDER), 0)
                     .when(value.rlike(_CERTAIN) | (F.col("assigned") == 1), 1))
    return findings.withColumn("label", label).where("label is not null")


def judge(findings: DataFrame, labelled: DataFrame) -> DataFrame:
    """``findings`` with ``score`` (0 to 1) and ``is_secret``.

    ``labelled`` has the ``FEATURES`` and ``label``.  If it lacks one of the
    two classes there is nothing to learn, and every finding gets the label
    that is there, or 1 if there is none: a secret is never let through for
    want of examples.
    """
    counts = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    if len(counts) < 2:
        scored = findings.withColumn("score", F.lit(float(next(iter(counts), 1))))
        return scored.withColumn("is_secret", F.col("score") >= THRESHOLD)
    share = min(1.0, MAX_TRAINING_FINDINGS / sum(counts.values()))
    sample = labelled.where(F.pmod(F.xxhash64("secret", *FEATURES), F.lit(1_000_000)) < int(share * 1_000_000))
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    forest = RandomForestClassifier(numTrees=20, maxDepth=5, seed=7, featureSubsetStrategy="sqrt")
    model = forest.fit(assembler.transform(sample))
    return (model.transform(assembler.transform(findings))
            .withColumn("score", vector_to_array("probability")[1])
            .drop("features", "rawPrediction", "probability", "prediction")
            .withColumn("is_secret", F.col("score") >= THRESHOLD))


def scan(docs: DataFrame, labelled: DataFrame | None = None, path: str = "source") -> DataFrame:
    """Every candidate of every document with its features, ``score`` and ``is_secret``."""
    findings = pinned(find_candidates(docs, path))
    return judge(findings, label_by_format(findings) if labelled is None else labelled)


def redact(docs: DataFrame, labelled: DataFrame | None = None, path: str = "source") -> DataFrame:
    """``docs`` with each secret replaced by ``REPLACEMENT``; rows and other columns stay.

    A secret that can't be an ordinary word is also replaced where the same text repeats it.
    """
    telling = F.when(F.col("secret").rlike(_TELLING), F.col("secret"))
    secrets = (scan(docs, labelled, path).where("is_secret")
               .groupBy("text_key").agg(F.collect_set("place").alias("secret_places"),
                                        F.collect_set(telling).alias("secrets_found"))
               .withColumnRenamed("text_key", "secrets_text_key"))
    keyed = docs.select(carried(docs), "text", text_key().alias("secrets_text_key")).join(
        secrets, "secrets_text_key", "left")

    def hidden(part: Column) -> Column:
        values = F.transform(part.found, lambda value, i: F.when(
            F.array_contains("secret_places", i), F.lit(REPLACEMENT)).otherwise(value))
        return F.array_join(F.flatten(F.zip_with(
            part.gaps, values, lambda gap, value: F.array(gap, F.coalesce(value, F.lit(""))))), "")

    # Longer ones first, in case one secret is part of another.
    longest_first = F.expr("array_sort(secrets_found, (a, b) -> length(b) - length(a))")
    cleaned = F.aggregate(longest_first, F.transform(F.array(_parts(F.col("text"))), hidden)[0],
                          lambda text, s: F.replace(text, s, F.lit(REPLACEMENT)))
    hidden_text = F.when(F.col("secret_places").isNull(), F.col("text")).otherwise(cleaned)
    return keyed.withColumn("hidden_text", hidden_text).select(
        *[(F.col("hidden_text") if c == "text" else F.col("doc")[c]).alias(c) for c in docs.columns])
