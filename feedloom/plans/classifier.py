"""Predicting from an issue's title and body whether it reports a fault.

An issue counts as a fault when any of its snapshots carries a label named
(trimmed, lower-cased) ``bug``, ``regression`` or ``🐛 crash``. The model is a
Spark ML pipeline: words and word pairs of the title (and, optionally, body
words under their own prefix), binary hashed term frequencies and a
class-weighted logistic regression whose regularization is chosen by
cross-validation on the training issues. The regression standardizes its
features, so document-frequency weights would cancel out and are not
computed. Training and scoring run as distributed jobs.

Fault reports are recognisable by short phrases ("fails when", "returns
wrong result"), hence the word pairs. On the feed's issues, body words are
mostly free prose shared by both classes and lower held-out accuracy, so the
default model reads the title only.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark import StorageLevel
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, SQLTransformer
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.plans import entities as E

# Label names (trimmed, lower-cased) that mark an issue as reporting a fault.
FAULT_LABELS = ("bug", "regression", "🐛 crash")
FEATURES = 1 << 16
TOKEN = r"[^\p{L}\p{N}]+"
REGULARIZATION = 0.5
# Regularization strengths tried by cross-validation, and the number of folds.
REGULARIZATION_GRID = (0.1, 0.5, 2.0)
FOLDS = 3


def fault_flags(feed: DataFrame) -> DataFrame:
    """(issue_id, is_fault) for every issue with a snapshot; true if any snapshot has a fault label."""
    el = E.label_elements(feed).select(
        "issue_id", F.lower(F.regexp_replace("name", r"^\s+|\s+\z", "")).isin(*FAULT_LABELS).alias("hit")
    )
    snaps = E.issue_snapshots(feed).select("issue_id").distinct()
    hits = el.groupBy("issue_id").agg(F.max(F.col("hit").cast("int")).alias("hit"))
    return snaps.join(hits, "issue_id", "left").select("issue_id", (F.coalesce("hit", F.lit(0)) == 1).alias("is_fault"))


def training_frame(issues: DataFrame, flags: DataFrame) -> DataFrame:
    """Issue text and label: (issue_id, title, body, label)."""
    return issues.select(
        "issue_id", F.coalesce("title", F.lit("")).alias("title"), F.coalesce("body", F.lit("")).alias("body")
    ).join(flags, "issue_id").select("issue_id", "title", "body", F.col("is_fault").cast("double").alias("label"))


def features(use_body: bool = False) -> list:
    """Stateless stages: title words and word pairs (``t:``), optional body words (``b:``), hashed."""
    tokens = "transform(concat(title_tokens, title_pairs), x -> concat('t:', x))"
    if use_body:
        tokens = f"concat({tokens}, transform(body_tokens, x -> concat('b:', x)))"
    return [
        RegexTokenizer(inputCol="title", outputCol="title_tokens", pattern=TOKEN, toLowercase=True),
        NGram(n=2, inputCol="title_tokens", outputCol="title_pairs"),
        RegexTokenizer(inputCol="body", outputCol="body_tokens", pattern=TOKEN, toLowercase=True),
        SQLTransformer(statement=f"SELECT *, {tokens} AS tokens FROM __THIS__"),
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=FEATURES, binary=True),
    ]


def classifier(reg: float = REGULARIZATION) -> LogisticRegression:
    return LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", maxIter=100, regParam=reg)


def pipeline(use_body: bool = False, reg: float = REGULARIZATION) -> Pipeline:
    """Features and classifier as one pipeline with a fixed regularization."""
    return Pipeline(stages=features(use_body) + [classifier(reg)])


def with_class_weights(train: DataFrame) -> DataFrame:
    """Weight each class by the inverse of its share, so both count equally."""
    counts = {r["label"]: r["n"] for r in train.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    w = F.lit(1.0)
    for label, n in counts.items():
        w = F.when(F.col("label") == label, F.lit(total / (len(counts) * n))).otherwise(w)
    return train.withColumn("weight", w)


def train(train_rows: DataFrame, model_path: str | None = None, use_body: bool = False) -> PipelineModel:
    """Fit the model, choosing the regularization by cross-validated ROC area.

    The feature stages hold no state, so the training rows are featurized
    once and only the regression is refitted per fold and setting. Only the
    training rows take part in the choice. Saves the fitted pipeline to
    ``model_path`` when given.
    """
    stages = features(use_body)
    featurized = PipelineModel(stages=stages).transform(with_class_weights(train_rows)).select("label", "weight", "features")
    featurized = featurized.persist(StorageLevel.MEMORY_AND_DISK)
    lr = classifier()
    grid = ParamGridBuilder().addGrid(lr.regParam, list(REGULARIZATION_GRID)).build()
    cv = CrossValidator(
        estimator=lr,
        estimatorParamMaps=grid,
        evaluator=BinaryClassificationEvaluator(labelCol="label"),
        numFolds=FOLDS,
        seed=7,
        parallelism=len(REGULARIZATION_GRID),
    )
    best = cv.fit(featurized).bestModel
    featurized.unpersist()
    model = PipelineModel(stages=stages + [best])
    if model_path:
        model.write().overwrite().save(model_path)
    return model


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """(issue_id, score, predicted) where score is the fault probability."""
    out = model.transform(rows)
    p = vector_to_array("probability")[1]
    return out.select("issue_id", p.alias("score"), (F.col("prediction") == 1.0).alias("predicted"))


def metrics(scored: DataFrame, truth: DataFrame) -> dict:
    """Area under the ROC curve of the score and balanced accuracy of the prediction."""
    joined = scored.join(truth.select("issue_id", "label"), "issue_id")
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(joined)
    r = joined.agg(
        F.sum(F.when((F.col("label") == 1) & F.col("predicted"), 1).otherwise(0)).alias("tp"),
        F.sum(F.when(F.col("label") == 1, 1).otherwise(0)).alias("pos"),
        F.sum(F.when((F.col("label") == 0) & ~F.col("predicted"), 1).otherwise(0)).alias("tn"),
        F.sum(F.when(F.col("label") == 0, 1).otherwise(0)).alias("neg"),
    ).first()
    tpr = r["tp"] / r["pos"] if r["pos"] else 0.0
    tnr = r["tn"] / r["neg"] if r["neg"] else 0.0
    return {"auc": auc, "balanced_accuracy": (tpr + tnr) / 2, "n_test": r["pos"] + r["neg"]}


def split(rows: DataFrame, folds: int = 5) -> tuple[DataFrame, DataFrame]:
    """Training rows (issue_id mod folds != 0) and test rows (== 0)."""
    test = F.pmod(F.col("issue_id"), F.lit(folds)) == 0
    return rows.where(~test), rows.where(test)
