"""Learned views of the workforce: satisfaction segments and attrition risk.

Features are built per employee with DataFrame aggregates (reviews reduced
per emp_id before any join) and the models are Spark ML estimators, which
train and score across the cluster.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwise.session import new_output_dir
from staffwise.sources.tables import RATING_COLUMNS, HRTables

SATISFACTION_COLUMNS = ("environment_satisfaction", "job_satisfaction", "relationship_satisfaction", "work_life_balance")


def _on_scale(c: str) -> Column:
    """A rating, or NULL when it is off the 1-5 scale."""
    return F.when(F.col(c).between(1, 5), F.col(c))


def _written(features: DataFrame, name: str) -> DataFrame:
    """The features written once, for the many passes of a fit and the scoring."""
    path = new_output_dir(features.sparkSession, name)
    features.write.parquet(path)
    return features.sparkSession.read.parquet(path)


def satisfaction_profiles(t: HRTables) -> DataFrame:
    """Per employee id present in ``employee``: number of reviews and mean of each satisfaction rating (1-5 only)."""
    per_emp = t.review.groupBy("emp_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        *[F.avg(_on_scale(c)).alias(f"avg_{c}") for c in SATISFACTION_COLUMNS],
    )
    people = t.employee.select("emp_id").distinct()
    return per_emp.join(people, "emp_id", "left_semi")


def satisfaction_segments(t: HRTables, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster reviewed employees into ``k`` segments of similar satisfaction profiles (k-means).

    Ratings off the 1-5 scale are ignored; an employee with no usable value
    for a rating takes the company mean for it. Output: emp_id, segment,
    n_reviews and the four mean ratings.
    """
    prof = _written(satisfaction_profiles(t), "satisfaction_profiles")
    feats = [f"avg_{c}" for c in SATISFACTION_COLUMNS]
    filled = [f"_f_{c}" for c in feats]
    pipe = Pipeline(
        stages=[
            Imputer(inputCols=feats, outputCols=filled, strategy="mean"),
            VectorAssembler(inputCols=filled, outputCol="_features"),
            KMeans(k=k, seed=seed, featuresCol="_features", predictionCol="segment"),
        ]
    )
    model = pipe.fit(prof)
    return model.transform(prof).select("emp_id", F.col("segment").cast("int").alias("segment"), "n_reviews", *feats)


# ---------------------------------------------------------------- attrition risk

CATEGORICAL = ("gender", "business_travel", "job_role", "marital_status", "state")
NUMERIC = (
    "age",
    "salary",
    "distance_km",
    "edu_id",
    "dept_id",
    "overtime_flag",
    "hire_year",
    "n_reviews",
    *[f"avg_{c}" for c in RATING_COLUMNS],
    "years_at_company",
    "years_in_role",
    "years_since_promotion",
    "years_with_manager",
)


def is_held_out(emp_id: str) -> Column:
    """Evaluation ids: those whose last hex digit is 0, 1 or 2. They never train the model."""
    return F.substring(F.col(emp_id), -1, 1).isin("0", "1", "2")


def attrition_features(t: HRTables) -> DataFrame:
    """One row per distinct emp_id: employee attributes, review means, history counters, and the label.

    Attributes come from one of the id's rows, the smallest, so reruns build
    the same features.

    ``label`` is 1.0 if any row of the id records a leaver, 0.0 if its known
    rows are all active, NULL if attrition is unknown.
    """
    emp = t.employee.groupBy("emp_id").agg(
        F.min(
            F.struct(
                *CATEGORICAL,
                "age",
                "salary",
                "distance_km",
                "edu_id",
                "dept_id",
                F.col("overtime").cast("double").alias("overtime_flag"),
                F.year("hire_date").cast("double").alias("hire_year"),
            )
        ).alias("e"),
        F.max(F.col("attrition").cast("double")).alias("label"),
    )
    emp = emp.select("emp_id", "e.*", "label")
    rev = t.review.groupBy("emp_id").agg(
        F.count(F.lit(1)).cast("double").alias("n_reviews"),
        *[F.avg(_on_scale(c)).alias(f"avg_{c}") for c in RATING_COLUMNS],
    )
    hist = t.history.groupBy("emp_id").agg(
        *[F.avg(c).alias(c) for c in ("years_at_company", "years_in_role", "years_since_promotion", "years_with_manager")]
    )
    return emp.join(rev, "emp_id", "left").join(hist, "emp_id", "left")


def _pipeline() -> Pipeline:
    idx = [f"_{c}_idx" for c in CATEGORICAL]
    oh = [f"_{c}_oh" for c in CATEGORICAL]
    filled = [f"_{c}_f" for c in NUMERIC]
    return Pipeline(
        stages=[
            StringIndexer(inputCols=list(CATEGORICAL), outputCols=idx, handleInvalid="keep"),
            OneHotEncoder(inputCols=idx, outputCols=oh, handleInvalid="keep"),
            Imputer(inputCols=list(NUMERIC), outputCols=filled, strategy="median"),
            VectorAssembler(inputCols=oh + filled, outputCol="_raw", handleInvalid="keep"),
            StandardScaler(inputCol="_raw", outputCol="_features"),
            LogisticRegression(featuresCol="_features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )


def attrition_risk(t: HRTables) -> DataFrame:
    """Risk of leaving (0 to 1) for every distinct emp_id, from a model trained on known outcomes.

    Training uses only ids with known attrition outside the evaluation set
    (:func:`is_held_out`). Every id gets one score.
    """
    feats = attrition_features(t)
    for c in NUMERIC:
        feats = feats.withColumn(c, F.col(c).cast("double"))
    feats = _written(feats, "attrition_features")
    train = feats.where(F.col("label").isNotNull() & ~is_held_out("emp_id"))
    model = _pipeline().fit(train)
    scored = model.transform(feats)
    return scored.select("emp_id", vector_to_array("probability")[1].alias("risk"), "label")


def held_out_auc(scores: DataFrame) -> DataFrame:
    """Area under the ROC curve of ``risk`` against the label, over evaluation ids with known attrition."""
    ev = scores.where(is_held_out("emp_id") & F.col("label").isNotNull())
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk", labelCol="label", metricName="areaUnderROC").evaluate(ev)
    return scores.sparkSession.createDataFrame([(float(auc),)], "held_out_auc double")


def attrition_risk_model_job(spark: SparkSession, base: str) -> DataFrame:
    """Train, score every employee, write the scores and the held-out AUC, return the scores."""
    scores = attrition_risk(HRTables(spark, base))
    out = new_output_dir(spark, "attrition_risk_model")
    scores.write.parquet(f"{out}/scores")
    written = spark.read.parquet(f"{out}/scores")
    held_out_auc(written).write.parquet(f"{out}/metrics")
    return written.select("emp_id", "risk")


# ---------------------------------------------------------------- expected salary

PAY_CATEGORICAL = ("job_role", "gender", "business_travel", "marital_status", "state")
PAY_NUMERIC = ("age", "distance_km", "edu_id", "dept_id", "overtime", "hire_year", "years_at_company", "years_in_role")


def pay_features(t: HRTables) -> DataFrame:
    """One row per active emp_id: its details, history counters, and the mean logarithm of its known salaries."""
    details = F.struct(
        *PAY_CATEGORICAL, "age", "distance_km", "edu_id", "dept_id",
        F.col("overtime").cast("double").alias("overtime"), F.year("hire_date").alias("hire_year"),
    )
    people = t.employee.where("attrition = false").groupBy("emp_id").agg(
        F.min(details).alias("e"), F.avg(F.when(F.col("salary") > 0, F.ln("salary"))).alias("log_salary")
    )
    counters = t.history.groupBy("emp_id").agg(*[F.avg(c).alias(c) for c in ("years_at_company", "years_in_role")])
    joined = people.select("emp_id", "e.*", "log_salary").join(counters, "emp_id", "left")
    return joined.select("emp_id", *PAY_CATEGORICAL, *[F.col(c).cast("double").alias(c) for c in PAY_NUMERIC], "log_salary")


def expected_salary(t: HRTables) -> DataFrame:
    """What every active employee would earn given role, age and background, learned from those not held out.

    Boosted trees estimate the logarithm of the salary, so estimates are positive and
    a few executives don't pull them up.
    """
    feats = _written(pay_features(t), "pay_features")
    indexed, filled = [f"{c}_index" for c in PAY_CATEGORICAL], [f"{c}_filled" for c in PAY_NUMERIC]
    steps = Pipeline(
        stages=[
            StringIndexer(inputCols=list(PAY_CATEGORICAL), outputCols=indexed, handleInvalid="keep"),
            Imputer(inputCols=list(PAY_NUMERIC), outputCols=filled, strategy="median"),
            VectorAssembler(inputCols=indexed + filled, outputCol="features"),
            GBTRegressor(labelCol="log_salary", maxIter=20, maxDepth=4, maxBins=128, seed=1),
        ]
    )
    model = steps.fit(feats.where(F.col("log_salary").isNotNull() & ~is_held_out("emp_id")))
    return model.transform(feats).select("emp_id", F.exp("prediction").alias("expected_salary"))


def held_out_pay_error(employee: DataFrame, estimates: DataFrame) -> DataFrame:
    """Median relative error of the estimates over active held-out employees with a known salary."""
    known = employee.where("attrition = false AND salary > 0").where(is_held_out("emp_id")).select("emp_id", "salary")
    error = F.abs(F.col("expected_salary") - F.col("salary")) / F.col("salary")
    return known.join(estimates, "emp_id").agg(F.percentile_approx(error, 0.5, 10_000).alias("median_error"))


def expected_salary_job(spark: SparkSession, base: str) -> DataFrame:
    """Estimate the salary of every active employee, write the estimates and their held-out error, return the estimates."""
    t = HRTables(spark, base)
    out = new_output_dir(spark, "expected_salary")
    expected_salary(t).write.parquet(f"{out}/estimates")
    estimates = spark.read.parquet(f"{out}/estimates")
    held_out_pay_error(t.employee, estimates).write.parquet(f"{out}/metrics")
    return estimates
