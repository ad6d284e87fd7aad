"""Secrets in texts, with false positives removed by a random forest.

Every run of sixteen or more characters of keys, with a digit among them, is a candidate,
also where several stand in one word, as in JSON without blanks. A forest trained on labelled findings judges it by its length, how often its
characters change kind, how many differ, how much of it common words cover, the path or source
of its text and the words around it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = r"[A-Za-z0-9+/=_\-]{16,}"
_CHANGES = r"[a-z](?=[A-Z0-9])|[A-Z](?=[a-z0-9])|[0-9](?=[A-Za-z])"
#: Everyday words whose letters tell a name or path from a random key.
COMMON = ("about after class config data file from home index info item lib linux local main name "
          "page path site test that this time user version with word").split()


def candidates(docs: DataFrame, text_col: str = "text", path_col: str = "source") -> DataFrame:
    """``docs`` without its text, one row per candidate: ``found``, its word number and features."""
    words = F.split(F.col(text_col), r"\s+")
    rows = docs.withColumn("_words", words).withColumn("_at", F.explode(F.filter(
        F.transform("_words", lambda w, i: F.when(
            (F.length(w) >= 16) & w.rlike("[0-9]") & w.rlike(KEY), i)), lambda i: i.isNotNull())))
    word = lambda shift: F.lower(F.coalesce(F.get("_words", F.col("_at") + shift), F.lit("")))
    # \G keeps the search from starting anew at every character after the last run.
    runs = lambda group: F.regexp_extract_all(F.get("_words", F.col("_at")), F.lit(rf"(?s)\G(.*?)({KEY})"), F.lit(group))
    rows = rows.withColumns({"_before": runs(1), "_run": runs(2)})
    rows = rows.withColumn("_last", F.concat(F.array(F.lit("")), "_run"))
    rows = rows.withColumn("_one", F.explode(F.arrays_zip("_before", "_run", "_last")))
    rows = rows.withColumn("found", F.col("_one._run")).where(F.col("found").rlike("[0-9]"))
    before = F.translate(F.concat("_one._last", "_one._before"), ";&?{}()[]", "," * 9)
    length = F.length("found")
    covered = length - F.length(F.regexp_replace(F.lower("found"), "|".join(COMMON), ""))
    own = F.lower(F.regexp_extract(F.concat(F.substring_index(before, ",", -1), "found"), r"^(.*?)[:=]", 1))
    return rows.withColumns({
        "word_no": F.col("_at"), "length": length.cast("double"),
        "changes": F.regexp_count("found", F.lit(_CHANGES)) / length,
        "digits": F.regexp_count("found", F.lit("[0-9]")) / length,
        "kinds": F.size(F.array_distinct(F.split("found", ""))) / length,
        "covered": covered / length,
        "path_words": F.split(F.lower(F.coalesce(F.col(path_col), F.lit(""))), r"[^a-z]+"),
        "near": F.array(own, word(-1), word(-2), word(1)),
    }).drop("_words", "_at", "_before", "_run", "_last", "_one", text_col)


def fit(findings: DataFrame, text_col: str = "text", path_col: str = "source",
        label_col: str = "secret", trees: int = 40) -> PipelineModel | None:
    """A forest trained on texts whose candidates are all secrets (1) or all not (0).

    Rows with a null label are not used. ``findings`` is a bounded set of reviewed cases;
    without any candidate among them there is no forest.
    """
    cases = candidates(findings.where(F.col(label_col).isNotNull()), text_col, path_col)
    if cases.isEmpty():
        return None
    return Pipeline(stages=[
        HashingTF(numFeatures=256, binary=True, inputCol="near", outputCol="near_words"),
        HashingTF(numFeatures=32, binary=True, inputCol="path_words", outputCol="path_kinds"),
        VectorAssembler(inputCols=["length", "changes", "digits", "kinds", "covered", "near_words",
                                   "path_kinds"], outputCol="features"),
        RandomForestClassifier(featuresCol="features", labelCol=label_col, numTrees=trees,
                               maxDepth=8, seed=1, probabilityCol="chances", predictionCol="is_secret"),
    ]).fit(cases)


def scan(docs: DataFrame, model: PipelineModel | None, id_col: str = "doc_id", text_col: str = "text",
         path_col: str = "source", threshold: float = 0.5) -> DataFrame:
    """Every secret in ``docs``: the id, ``word_no``, ``found`` and its ``chance``.

    Null and empty texts have none. Rows with a null id are reported under a null id, and
    repeated rows each report their own findings. Without a model every candidate is reported,
    with a null chance.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(path_col).alias("path"))
    found = candidates(rows, "text", "path")
    if model is None:
        return found.select(F.col("id").alias(id_col), "word_no", "found", F.lit(None).cast("double").alias("chance"))
    judged = model.transform(found)
    chance: Column = vector_to_array("chances")[1]
    return (judged.select(F.col("id").alias(id_col), "word_no", "found", chance.alias("chance"))
            .where(F.col("chance") >= threshold))
