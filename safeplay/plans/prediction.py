"""Accident prediction with Spark ML pipelines.

Both models train on a deterministic split (ids divisible by 5 are held out)
and run as distributed Spark ML stages: feature assembly, hashing and the
linear models are all executed by the cluster, never on the driver.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    HashingTF,
    IDF,
    IndexToString,
    NGram,
    OneHotEncoder,
    RegexTokenizer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from safeplay import vocabulary as V
from safeplay.session import run_folder, stored


def held_out(id_col: str) -> F.Column:
    return (F.col(id_col) % 5) == 0


def trained(pipeline: Pipeline, rows: DataFrame, model_path: str = None) -> PipelineModel:
    """The model learned from ``rows``, as saved under ``model_path`` (a new folder if not given).

    A model fresh from training still holds its training summary and with it the
    session, which cannot be sent to tasks once any query has observed metrics.
    The saved model holds neither."""
    path = model_path or run_folder(rows.sparkSession, "models")
    pipeline.fit(rows).write().overwrite().save(path)
    return PipelineModel.load(path)


# --- facility risk --------------------------------------------------------


def _flag(cond) -> F.Column:
    return F.coalesce(cond.cast("double"), F.lit(0.0))


def facility_features(facility_table: DataFrame, equipment_table: DataFrame,
                      clean_inspections: DataFrame) -> DataFrame:
    """Per published facility: equipment, upkeep and category features."""
    equipment = equipment_table.groupBy("facility_id").agg(
        F.count(F.lit(1)).alias("equipment_count"),
        F.count_distinct("type_code").alias("equipment_types"))
    upkeep = clean_inspections.where(F.col("facility_id").isNotNull()).groupBy("facility_id").agg(
        F.count(F.lit(1)).alias("verdicts"),
        F.count(F.when(F.col("passed") == V.FAILED, 1)).alias("fails"))
    f = (facility_table.join(equipment, "facility_id", "left").join(upkeep, "facility_id", "left")
         .fillna(0, ["equipment_count", "equipment_types", "verdicts", "fails"]))
    return f.select(
        "facility_id", "facility_code",
        F.log1p("equipment_count").alias("log_equipment"),
        F.col("equipment_types").cast("double").alias("equipment_types"),
        F.log1p("fails").alias("log_fails"),
        (F.col("fails") / F.greatest(F.col("verdicts"), F.lit(1))).alias("fail_share"),
        _flag(F.col("setting") == V.OUTDOOR).alias("outdoor"),
        _flag(F.col("mandate") == V.MANDATORY).alias("mandatory"),
        _flag(F.col("ownership") == V.PUBLIC).alias("public"),
        F.coalesce(F.col("place_code"), F.lit("none")).alias("place"),
        F.coalesce(F.col("surface_code"), F.lit("none")).alias("surface"))


def risk_labels(features: DataFrame, accident_table: DataFrame) -> DataFrame:
    has_accident = accident_table.select("facility_code").distinct().withColumn("label", F.lit(1.0))
    return (features.join(has_accident, "facility_code", "left")
            .withColumn("label", F.coalesce(F.col("label"), F.lit(0.0))))


def risk_pipeline() -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCols=["place", "surface"], outputCols=["place_ix", "surface_ix"],
                      handleInvalid="keep"),
        OneHotEncoder(inputCols=["place_ix", "surface_ix"], outputCols=["place_vec", "surface_vec"],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=["log_equipment", "equipment_types", "log_fails", "fail_share",
                                   "outdoor", "mandatory", "public", "place_vec", "surface_vec"],
                        outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01),
    ])


def accident_risk_scores(facility_table, equipment_table, clean_inspections, accident_table,
                         model_path: str = None) -> DataFrame:
    """risk_score in [0, 1] for every published facility; the model is
    trained on facilities whose id is not divisible by 5 and saved to
    ``model_path`` (a new folder if not given)."""
    data = stored(risk_labels(facility_features(facility_table, equipment_table, clean_inspections), accident_table),
                  "accident_risk")
    model = trained(risk_pipeline(), data.where(~held_out("facility_id")), model_path)
    scored = model.transform(data)
    return scored.select("facility_id", vector_to_array("probability")[1].alias("risk_score"))


def auc(scored: DataFrame, score: str = "risk_score", label: str = "label") -> float:
    """Area under the ROC curve, computed with Spark's evaluator."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    ev = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label, metricName="areaUnderROC")
    return ev.evaluate(scored.withColumn(label, F.col(label).cast("double")))


# --- accident causes ------------------------------------------------------


def cause_pipeline(features: int = 1 << 14) -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="cause_code", outputCol="label", handleInvalid="keep"),
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[\s\p{Punct}]+", toLowercase=False),
        NGram(n=2, inputCol="words", outputCol="bigrams"),
        HashingTF(inputCol="words", outputCol="tf1", numFeatures=features),
        HashingTF(inputCol="bigrams", outputCol="tf2", numFeatures=features),
        VectorAssembler(inputCols=["tf1", "tf2"], outputCol="tf"),
        IDF(inputCol="tf", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.001,
                           family="multinomial"),
    ])


def _text(df: DataFrame) -> DataFrame:
    return df.withColumn("text", F.concat_ws(" ", F.coalesce("description", F.lit("")),
                                             F.coalesce("action_taken", F.lit(""))))


def accident_cause_classifier(accident_table: DataFrame, model_path: str = None) -> DataFrame:
    """Predicted cause code for each held-out accident (id divisible by 5)."""
    data = stored(_text(accident_table), "accident_causes")
    model = trained(cause_pipeline(), data.where(~held_out("accident_id")), model_path)
    labels = model.stages[0].labelsArray[0]
    to_code = IndexToString(inputCol="prediction", outputCol="predicted_cause", labels=labels)
    held = data.where(held_out("accident_id"))
    return to_code.transform(model.transform(held)).select("accident_id", "predicted_cause")
