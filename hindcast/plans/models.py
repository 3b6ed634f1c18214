"""Models learnt from the scored forecasts: bias correction, a category predictor, climate clusters.

All fitting is distributed: least squares from aggregated sums, and MLlib
estimators that iterate over the data with Spark jobs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    FeatureHasher,
    HashingTF,
    RegexTokenizer,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hindcast.config import WET_CATEGORIES
from hindcast.session import ensure_checkpoint_dir

SPLIT_DATE = dt.date(2025, 10, 1)


def bias_correction_model(accuracy: DataFrame, split: dt.date = SPLIT_DATE) -> DataFrame:
    """Per-lead least-squares correction ``actual ~ intercept + slope * predicted``, scored on later dates.

    Training rows have a target date before ``split``; test rows on or after.
    The fit is closed-form from per-lead sums (``covar_samp / var_samp``),
    so it is one aggregation however many rows there are.
    """
    x, y = F.col("predicted_max_temp"), F.col("actual_max_temp")
    rows = accuracy.where(x.isNotNull() & y.isNotNull()).select("lead_time_days", "target_date", x, y)
    train = rows.where(F.col("target_date") < F.lit(split))
    test = rows.where(F.col("target_date") >= F.lit(split))
    fit = (
        train.groupBy("lead_time_days")
        .agg(
            F.count(F.lit(1)).alias("n_train"),
            F.count_distinct("predicted_max_temp").alias("_distinct"),
            (F.covar_samp("predicted_max_temp", "actual_max_temp") / F.var_samp("predicted_max_temp")).alias("slope"),
            F.avg("predicted_max_temp").alias("_mx"),
            F.avg("actual_max_temp").alias("_my"),
        )
        .where(F.col("_distinct") >= 2)
        .withColumn("intercept", F.col("_my") - F.col("slope") * F.col("_mx"))
    )
    scored = test.join(fit.select("lead_time_days", "intercept", "slope"), "lead_time_days").select(
        "lead_time_days",
        F.abs(x - y).alias("_raw"),
        F.abs(F.col("intercept") + F.col("slope") * x - y).alias("_corr"),
    )
    errors = scored.groupBy("lead_time_days").agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg("_raw").alias("mae_raw"),
        F.avg("_corr").alias("mae_corrected"),
    )
    return fit.join(errors, "lead_time_days", "left").select(
        "lead_time_days",
        "n_train",
        F.coalesce(F.col("n_test"), F.lit(0)).cast("long").alias("n_test"),
        "intercept",
        "slope",
        "mae_raw",
        "mae_corrected",
    )


def condition_predictor(scored: DataFrame, split: dt.date = SPLIT_DATE) -> DataFrame:
    """Predict the same-day category from an advance forecast's phrase, lead, location and month.

    ``scored`` holds one row per scored advance forecast with its raw
    ``summary_forecast`` text, ``lead_time_days``, ``location_id``,
    ``target_date``, the rule-based ``predicted_condition`` and the
    ``actual_condition`` label.  A multinomial logistic regression on hashed
    phrase words plus hashed one-hot lead, location and month is trained on target
    dates before ``split`` and assessed on later ones, next to the rule-based answer of
    taking the rule category of the advance phrase as the prediction.

    Returns one row per lead of the held-out rows: test_rows,
    model_accuracy, rule_accuracy.
    """
    data = scored.where(F.col("actual_condition").isNotNull()).select(
        F.coalesce(F.col("summary_forecast"), F.lit("")).alias("phrase"),
        F.col("lead_time_days").cast("string").alias("lead"),
        F.coalesce(F.col("location_id"), F.lit("?")).alias("location"),
        F.month("target_date").cast("string").alias("month"),
        "lead_time_days",
        "target_date",
        "predicted_condition",
        "actual_condition",
    )
    # Fitting passes over the rows many times; read them from the shared
    # checkpoint folder instead of re-deriving the scores from history each pass.
    ensure_checkpoint_dir(scored.sparkSession)
    data = data.checkpoint()
    train = data.where(F.col("target_date") < F.lit(split))
    test = data.where(F.col("target_date") >= F.lit(split))
    stages = [
        StringIndexer(inputCol="actual_condition", outputCol="label", handleInvalid="keep"),
        RegexTokenizer(inputCol="phrase", outputCol="words", pattern=r"\W+", toLowercase=True),
        HashingTF(inputCol="words", outputCol="phrase_tf", numFeatures=1 << 10),
        # Hashed one-hot of lead, location and month: no vocabulary of locations
        # is collected to the driver, however many locations there are.
        FeatureHasher(
            inputCols=["lead", "location", "month"],
            categoricalCols=["lead", "location", "month"],
            outputCol="context",
            numFeatures=1 << 12,
        ),
        VectorAssembler(inputCols=["phrase_tf", "context"], outputCol="features"),
        LogisticRegression(maxIter=25, regParam=0.01, tol=1e-4, family="multinomial"),
    ]
    model = Pipeline(stages=stages).fit(train)
    labels = model.stages[0].labels
    predicted = model.transform(test)
    label_of = F.element_at(F.array(*[F.lit(v) for v in labels]), F.col("prediction").cast("int") + 1)
    assessed = predicted.select(
        "lead_time_days",
        (label_of == F.col("actual_condition")).alias("_model_hit"),
        (F.col("predicted_condition") == F.col("actual_condition")).alias("_rule_hit"),
    )
    return assessed.groupBy("lead_time_days").agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg(F.col("_model_hit").cast("double")).alias("model_accuracy"),
        F.avg(F.col("_rule_hit").cast("double")).alias("rule_accuracy"),
    )


def location_climate_features(conditions: DataFrame) -> DataFrame:
    """Per location: mean forecast max and min temperature and share of wet days (latest forecasts)."""
    return (
        conditions.where(F.col("location_id").isNotNull())
        .groupBy("location_id")
        .agg(
            F.avg("max_temp").alias("mean_max_temp"),
            F.avg("min_temp").alias("mean_min_temp"),
            F.avg(F.col("summary_condition").isin(*WET_CATEGORIES).cast("double")).alias("wet_share"),
        )
        .where(F.col("mean_max_temp").isNotNull() & F.col("mean_min_temp").isNotNull())
    )


def location_clusters(conditions: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Group locations into ``k`` climate clusters with k-means, iterated to convergence.

    Features are standardised so temperatures and the wet share weigh alike.
    Returns location_id, cluster and the three features.
    """
    ensure_checkpoint_dir(conditions.sparkSession)
    features = location_climate_features(conditions).checkpoint()
    assembler = VectorAssembler(inputCols=["mean_max_temp", "mean_min_temp", "wet_share"], outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    kmeans = KMeans(k=k, seed=seed, maxIter=100, tol=1e-6, featuresCol="features", predictionCol="cluster")
    model = Pipeline(stages=[assembler, scaler, kmeans]).fit(features)
    return model.transform(features).select(
        "location_id", F.col("cluster").cast("int").alias("cluster"), "mean_max_temp", "mean_min_temp", "wet_share"
    )
