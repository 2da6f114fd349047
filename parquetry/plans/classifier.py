"""A model that predicts acceptance or rejection from an application's text and classification.

Labels are the published decisions (``ACCEPTED`` = 1, ``REJECTED`` = 0); one version per
application is used (the earliest), and applications are split into training and
held-out sets by a hash of the key, so versions of one application never straddle the
split. Features: hashed term frequencies with inverse document frequency over title
and abstract, and the CPC section and class of the main label. Everything trains on
Spark ML, distributed over the rows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.feature import HashingTF, IDF, OneHotEncoder, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parquetry import schema as S
from parquetry.operators.records import earliest_versions
from parquetry.session import scratch_path
from parquetry.sources.tables import table

PUBLISHED = "published_applications"
ROWS_PER_PARTITION = 200_000


@dataclass
class DecisionModel:
    model: PipelineModel
    train: DataFrame
    test: DataFrame


def labelled(df: DataFrame, key: str = S.KEY) -> DataFrame:
    """One row per decided application: key, label, text and classification features."""
    decided = df.where(F.col("decision").isin(*S.ALLOWED_DECISIONS) & F.col(key).isNotNull())
    rows = earliest_versions(decided, key)
    cpc = F.coalesce(F.nullif(F.col("main_cpc_label"), F.lit("")), F.lit("?"))
    return rows.select(
        key,
        "decision",
        (F.col("decision") == "ACCEPTED").cast("double").alias("label"),
        F.concat_ws(" ", F.coalesce("title", F.lit("")), F.coalesce("abstract", F.lit(""))).alias("text"),
        F.substring(cpc, 1, 1).alias("cpc_section"),
        F.substring(cpc, 1, 3).alias("cpc_class"),
    )


def split(rows: DataFrame, key: str = S.KEY, test_fraction: float = 0.2) -> tuple[DataFrame, DataFrame]:
    """Deterministic split by a hash of the key."""
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(1000))
    cut = int(round(test_fraction * 1000))
    return rows.where(bucket >= cut), rows.where(bucket < cut)


def pipeline(num_features: int = 1 << 16) -> Pipeline:
    stages = [
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"\W+", minTokenLength=2),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="tfidf", minDocFreq=2),
        StringIndexer(inputCols=["cpc_section", "cpc_class"], outputCols=["section_ix", "class_ix"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["section_ix", "class_ix"], outputCols=["section_vec", "class_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=["tfidf", "section_vec", "class_vec"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=25, regParam=0.01),
    ]
    return Pipeline(stages=stages)


def train_decision_model(published: DataFrame, test_fraction: float = 0.2) -> DecisionModel:
    """Fit the pipeline on the training applications.

    The labelled rows come out of a deduplicating shuffle and fitting passes over them
    many times, so they are persisted (memory, spilling to disk) for the fit.
    """
    rows = labelled(published).persist(StorageLevel.MEMORY_AND_DISK)
    n = rows.count()
    # Each optimizer pass runs one task per partition; size partitions by rows, not by input files.
    sized = rows.repartition(max(1, math.ceil(n / ROWS_PER_PARTITION))).persist(StorageLevel.MEMORY_AND_DISK)
    sized.count()
    rows.unpersist()
    train, test = split(sized, test_fraction=test_fraction)
    fitted = pipeline().fit(train)
    # Saved and read back as a deployed model is: the reloaded model carries no training
    # summary, which holds the session and cannot be shipped inside later tasks.
    path = scratch_path(published.sparkSession, "decision_model")
    fitted.write().save(path)
    return DecisionModel(PipelineModel.load(path), train, test)


def area_under_roc(pred: DataFrame, bins: int = 10_000) -> DataFrame:
    """One row: the area under the ROC curve of the accepted-class probability.

    Scores are binned (ties within a bin count one half), so the work after the
    aggregate is bounded by ``bins`` rows whatever the number of predictions.
    """
    p = vector_to_array("probability")[1]
    per_bin = pred.groupBy(F.floor(p * bins).alias("b")).agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg")
    )
    below = Window.orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    ranked = per_bin.withColumn("neg_below", F.coalesce(F.sum("neg").over(below), F.lit(0)))
    return ranked.agg(
        (
            F.sum(F.col("pos") * F.col("neg_below") + 0.5 * F.col("pos") * F.col("neg"))
            / (F.sum("pos") * F.sum("neg"))
        ).alias("area_under_roc")
    )


def evaluate(m: DecisionModel) -> DataFrame:
    """One row: sizes of both sets, held-out accuracy, area under ROC and the majority-class rate."""
    pred = m.model.transform(m.test)
    auc = area_under_roc(pred).first()[0]
    n_train = m.train.count()
    train_pos = m.train.agg(F.avg("label")).first()[0]
    majority = 1.0 if (train_pos or 0) >= 0.5 else 0.0
    out = pred.agg(
        F.count("*").alias("n_test"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg((F.col("label") == F.lit(majority)).cast("double")).alias("majority_accuracy"),
    )
    return out.select(
        F.lit(n_train).cast("bigint").alias("n_train"), "n_test", "accuracy",
        F.lit(auc).cast("double").alias("area_under_roc"), "majority_accuracy",
    )


def decision_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on the published decisions and report held-out quality."""
    m = train_decision_model(table(spark, tables_dir, PUBLISHED))
    report = evaluate(m)
    return spark.createDataFrame(report.collect(), report.schema)
