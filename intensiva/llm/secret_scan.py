"""Secrets in texts, with false positives removed by a random forest.

Every sequence of ten or more visible characters with a digit in it is a
candidate, and so is whatever is assigned to a word such as password. The forest judges it by its length, by how its characters change
between letters, digits and marks, by how much of it dictionary words cover, by
the path it was found in, and by the words around it. It learns from labelled
findings; where nobody has labelled any, well-known credential formats do.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intensiva.llm.storage import durable

#: Up to two words without digits, and the candidate after them.
_FOUND = r"(?<!\S)(?:[^\s0-9]+[ \t]+){0,2}(?=\S{10})[^\s0-9]*[0-9]\S*"
_NAME = r"^[\"'(\[{]*([A-Za-z_][A-Za-z_.-]*)[\"']?[=:]+(?=.)"
#: A value up to its closing quote; without quotes, the marks around it that cannot belong to a key.
_QUOTED = r"^[(\[{<]*([\"'`])(.+?)\1"
_MARKS = r"^[\"'`(\[{<*#]+|[^\p{L}0-9+/=_-]+$"
_KEY_WORDS = ["password", "passwd", "pwd", "secret", "token", "api_key", "apikey", "access_key", "auth"]
#: An assignment to a key word, up to its value; and with the value. One without quotes or digit ends its line, unlike prose.
_TO_KEY_WORD = rf"(?i)(?<![\w.-])(?:[\w.-]*[_.-])?({'|'.join(_KEY_WORDS)})[\"'`]?[ \t]*(?:=>|:=|[:=])[ \t]*"
_ASSIGNED = _TO_KEY_WORD + r"(?:\"[^\"\n]+\"|'[^'\n]+'|`[^`\n]+`|(?![\"'`=])(?:(?<==)\S+|[^\s0-9]*[0-9]\S*|\S+(?=[ \t]*(?:\n|$))))"
#: Assigned values that are no secrets: literals, small numbers, references, calls and blanks to fill in.
_NO_SECRET = r"(?i)^(none|null|nil|true|false|undefined|[0-9]{1,3}|[*x.]+|[$%<{\[(].*|[\w.]+[(\[].*|\s*)$"
#: Words that settings give instead of a secret.
_SETTINGS = ["required", "optional", "basic", "bearer", "digest", "enabled", "disabled", "default", "string", "text",
             "hidden", "yes", "no", "on", "off", "change", "reset", "forgot", "missing", "invalid", "expired"]
#: People choose passwords of any form; the other key words name generated values, which are long and hold a digit.
_CHOSEN = ["password", "passwd", "pwd", "secret"]
#: Access keys of cloud accounts, tokens of code hosts and of chat and payment services, signed web tokens.
_KEY_FORMATS = r"^(AKIA[0-9A-Z]{16}|gh[pousr]_[0-9A-Za-z]{36}|xox[abprs]-[0-9A-Za-z-]{10,}|sk_live_[0-9A-Za-z]{24,}|eyJ[\w-]+\.[\w-]+\.[\w-]+)$"
STATISTICS = ["length", "changes", "letter_digit", "digits", "upper", "marks", "distinct", "dictionary"]


def candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str = "source") -> DataFrame:
    """Each distinct candidate of a text: id, path, value, start of its first place, name, before, after.

    ``start`` counts characters from 0. ``name`` is the word that the value is
    assigned to, or empty.
    """
    around = F.transform(F.array_distinct(F.regexp_extract_all("text", F.lit(_FOUND), F.lit(0))), lambda found: F.struct(
        found.alias("found"), F.substring(F.col("text"), F.instr(F.col("text"), found) + F.length(found), F.lit(40)).alias("rest"),
        F.instr(F.col("text"), found).alias("at")))
    path = F.col(path_col).cast("string") if path_col in docs.columns else F.lit("")
    rows = (docs.select(F.col(id_col).alias("id"), F.coalesce(path, F.lit("")).alias("path"), F.col(text_col).alias("text"))
            .where(F.col("text").rlike(f"(?i)[0-9]|{'|'.join(_KEY_WORDS)}")))
    assigned_rows = _assigned(rows)
    rows = rows.select("id", "path", F.explode(around).alias("c")).select("id", "path", "c.*")
    words = rows.select("*", F.split("found", r"[ \t]+").alias("words"))
    last = F.element_at("words", -1)
    given = F.regexp_replace(last, _NAME, "")
    quoted = F.regexp_extract(given, _QUOTED, 2)
    split = words.select("*", F.regexp_extract(last, _NAME, 1).alias("inner"),
                         F.when(quoted != "", quoted).otherwise(F.regexp_replace(given, _MARKS, "")).alias("value"))
    before = F.slice("words", 1, F.size("words") - 1)
    assigned = F.element_at(before, -1).isin("=", ":", ":=") & (F.size(before) > 1)
    outer = F.when((F.size(before) > 0) & assigned, F.get(before, F.size(before) - 2)).otherwise("")
    free = (split.where(F.length("value") >= 8)
            .select("id", "path", "value", (F.col("at") - 1 + F.instr("found", F.col("value")) - 1).alias("start"),
                    F.lower(F.when(F.col("inner") != "", F.col("inner")).otherwise(outer)).alias("name"),
                    F.transform(before, lambda w: F.lower(F.regexp_replace(w, r"[^\p{L}_]+", ""))).alias("before"),
                    F.lower(F.regexp_extract("rest", r"^\S*\s+(\p{L}+)", 1)).alias("after"), F.lit(False).alias("assigned")))
    # What is found both ways at one place counts as assigned.
    row = F.struct("path", "value", "start", "name", "before", "after")
    places = free.union(assigned_rows).groupBy("id", "start").agg(F.max_by(row, "assigned").alias("c")).select("id", "c.*")
    return places.groupBy("id", "value").agg(F.min_by(row, "start").alias("c")).select("id", "c.*")


def _assigned(texts: DataFrame) -> DataFrame:
    """The values in ``texts`` (id, path, text) that are assigned to key words, of any length and characters."""
    matches = F.array_distinct(F.regexp_extract_all("text", F.lit(_ASSIGNED), F.lit(0)))
    found = (texts.select("id", "path", "text", F.explode(matches).alias("found"))
             .select("id", "path", "found", F.instr(F.col("text"), F.col("found")).alias("at"),
                     F.substring(F.col("text"), F.instr(F.col("text"), F.col("found")) + F.length("found"), F.lit(40)).alias("rest"),
                     F.regexp_extract("found", f"^{_TO_KEY_WORD}[\"'`]?", 0).alias("to"),
                     F.lower(F.regexp_extract("found", f"^{_TO_KEY_WORD}", 1)).alias("name")))
    given = F.substring(F.col("found"), F.length("to") + 1, F.length("found"))
    # Marks may belong to a password, but not to the end of a long key.
    bare = F.regexp_replace(F.regexp_replace(given, r"[,;)\]}\"'`]+$", ""), r"^([0-9A-Za-z+/_=-]{20,})[^0-9A-Za-z+/_=-]+$", "$1")
    value = F.when(F.col("to").rlike("[\"'`]$"), F.substring(given, F.lit(1), F.length(given) - 1)).otherwise(bare)
    return found.select("id", "path", value.alias("value"), (F.col("at") - 1 + F.length("to")).alias("start"), "name",
                        F.array("name").alias("before"), F.lower(F.regexp_extract("rest", r"^\S*\s+(\p{L}+)", 1)).alias("after"),
                        F.lit(True).alias("assigned")).where("value != ''")


def label_by_format(found: DataFrame) -> DataFrame:
    """``found`` with a ``label``: 1 for known credential formats, assigned passwords and keys, else 0."""
    generated = F.col("value").rlike("^(?=.*[0-9])(?=.*\\p{L}).{8,}$") | F.col("value").rlike("^[0-9]{16,}$")
    assigned = (F.col("name").isin(_KEY_WORDS) & (F.col("name").isin(_CHOSEN) | generated)
                & ~F.col("value").rlike(_NO_SECRET) & ~F.lower("value").isin(_SETTINGS))
    return found.withColumn("label", (assigned | F.col("value").rlike(_KEY_FORMATS)).cast("double"))


def _share(characters: str) -> Column:
    return F.length(F.regexp_replace("value", f"[^{characters}]", "")) / F.length("value")


def _features(found: DataFrame, dictionary: list[str]) -> DataFrame:
    """``found`` with the numbers and words that the forest sees."""
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace("value", r"\p{Ll}", "a"), r"\p{Lu}", "A"), "[0-9]", "0")
    steps = F.regexp_replace(F.regexp_replace(kinds, r"[^aA0]", "-"), r"(.)\1+", "$1")
    runs = F.filter(F.split(F.lower("value"), r"[^\p{L}]+"), lambda run: run.isin(dictionary) & (F.length(run) > 2))
    covered = F.aggregate(runs, F.lit(0), lambda total, run: total + F.length(run))
    tagged = F.concat(
        F.transform(F.split("path", r"[/\\]+"), lambda part: F.concat(F.lit("path "), part)),
        F.transform("before", lambda word: F.concat(F.lit("before "), word)),
        F.array(F.concat(F.lit("name "), "name"), F.concat(F.lit("after "), "after")))
    return found.select(
        "*", F.length("value").cast("double").alias("length"),
        (F.length(steps) / F.length("value")).alias("changes"),
        (F.size(F.regexp_extract_all(steps, F.lit("[aA](?=0)|0(?=[aA])"), F.lit(0))) / F.length("value")).alias("letter_digit"),
        _share("0-9").alias("digits"), _share(r"\p{Lu}").alias("upper"), (1 - _share(r"\p{L}0-9")).alias("marks"),
        (F.size(F.array_distinct(F.split("value", ""))) / F.length("value")).alias("distinct"),
        (covered / F.length("value")).alias("dictionary"), tagged.alias("words"))


class SecretModel:
    """A dictionary of the words around findings, and a forest trained on labelled findings."""

    def __init__(self, labelled: DataFrame, most_findings: int = 20_000, words: int = 2000, seed: int = 3):
        """Fits on at most ``most_findings`` rows of each label (as ``candidates`` makes them, with a 0 or 1 in ``label``).

        Each label is drawn by itself, so that rare secrets are all learned from.
        """
        around = labelled.select(F.explode(F.concat("before", F.array("after"))).alias("word")).where(F.length("word") > 2)
        self.dictionary = [r.word for r in around.groupBy("word").count().orderBy(F.desc("count"), "word").limit(words).collect()]
        false, true = [labelled.where(F.col("label") == label).orderBy(F.xxhash64("id", "value")).limit(most_findings)
                       for label in (0, 1)]
        drawn = durable(_features(false.union(true), self.dictionary))
        self.forest: PipelineModel | None = None
        if drawn.select("label").distinct().count() == 2:
            self.forest = Pipeline(stages=[
                HashingTF(inputCol="words", outputCol="hashed", numFeatures=256, binary=True),
                VectorAssembler(inputCols=[*STATISTICS, "hashed"], outputCol="features"),
                RandomForestClassifier(numTrees=30, maxDepth=8, featureSubsetStrategy="onethird", seed=seed),
            ]).fit(drawn)

    def judge(self, found: DataFrame) -> DataFrame:
        """``found`` with the ``probability`` of being a secret; that of ``label_by_format`` if one label was missing."""
        if self.forest is None:
            return label_by_format(found).select(*found.columns, F.col("label").alias("probability"))
        judged = self.forest.transform(_features(found, self.dictionary))
        return judged.select(*found.columns, vector_to_array("probability")[1].alias("probability"))


def scan(docs: DataFrame, labelled: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text",
         path_col: str = "source", least: float = 0.5) -> DataFrame:
    """The secrets in ``docs``: id, value, start, length, name, probability; each value once per document.

    Null and empty texts have none, a missing path column counts as an empty
    path, and other columns are ignored. Rows that share an id count as one
    document.
    """
    found = durable(candidates(docs, id_col, text_col, path_col))
    model = SecretModel(label_by_format(found) if labelled is None else labelled)
    return (model.judge(found).where(F.col("probability") >= least)
            .select(F.col("id").alias(id_col), "value", "start", F.length("value").alias("length"), "name", "probability"))


def redact(docs: DataFrame, secrets: DataFrame, id_col: str = "doc_id", text_col: str = "text",
           mask: str = "[secret]") -> DataFrame:
    """``docs`` with every occurrence of their ``secrets`` replaced by ``mask``; all rows and columns stay.

    Secrets of under eight characters are left alone inside longer words.
    """
    values = secrets.groupBy(id_col).agg(F.sort_array(F.collect_set(F.struct(-F.length("value"), "value"))).alias("_secrets"))
    masked = F.aggregate("_secrets", F.col(text_col), lambda text, s: F.when(
        F.length(s["value"]) >= 8, F.replace(text, s["value"], F.lit(mask))).otherwise(F.regexp_replace(
            text, F.concat(F.lit(r"(?<![\p{L}0-9])\Q"), F.replace(s["value"], F.lit(r"\E"), F.lit(r"\E\\E\Q")),
                           F.lit(r"\E(?![\p{L}0-9])")), F.lit(mask.replace("\\", r"\\").replace("$", r"\$")))))
    return (docs.join(values, id_col, "left")
            .withColumn(text_col, F.when(F.col("_secrets").isNull(), F.col(text_col)).otherwise(masked))
            .select(*[F.col(f"`{c}`") for c in docs.columns]))
