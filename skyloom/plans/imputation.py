"""Equipment imputation: learn aircraft type from flight behaviour.

Per aircraft, behaviour features are aggregated from its accepted messages
(altitude and speed levels and spread, message-type mix, climb activity,
traffic volume). Aircraft whose current record has a real equipment code
train a random forest (Spark ML, trained on the executors); the aircraft with
null, ``Unknown`` or no registry equipment get a predicted code and the
model's confidence. A held-out share of the labelled aircraft measures
accuracy next to the majority-class baseline.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyloom.plans.day import FlightDay

FEATURES = ["messages", "alt_mean", "alt_max", "alt_std", "speed_mean", "speed_max", "speed_std",
            "share_position", "share_velocity", "share_altitude", "share_callsign", "share_surface",
            "windows"]


def behaviour_features(accepted: DataFrame) -> DataFrame:
    """One row of behaviour features per aircraft (nulls as 0)."""
    alt = F.when(F.col("msg_type").isin(3, 5, 7), F.col("altitude"))
    spd = F.when(F.col("msg_type") == 4, F.col("speed"))
    n = F.count(F.lit(1))

    def share(*types):
        return F.count(F.when(F.col("msg_type").isin(*types), True)) / n

    feats = accepted.groupBy("icao").agg(
        n.cast("double").alias("messages"),
        F.avg(alt).alias("alt_mean"), F.max(alt).cast("double").alias("alt_max"),
        F.stddev(alt).alias("alt_std"),
        F.avg(spd).alias("speed_mean"), F.max(spd).cast("double").alias("speed_max"),
        F.stddev(spd).alias("speed_std"),
        share(3).alias("share_position"), share(4).alias("share_velocity"),
        share(5, 7).alias("share_altitude"), share(1).alias("share_callsign"),
        share(2).alias("share_surface"),
        F.count_distinct(F.floor(F.unix_seconds("event_time") / 5)).cast("double").alias("windows"))
    return feats.fillna(0.0, subset=FEATURES)


def _code(col: str = "equipment") -> F.Column:
    return F.upper(F.regexp_replace(col, r"^\s+|\s+$", ""))


def labelled_aircraft(day: FlightDay) -> DataFrame:
    """Features plus the aircraft's current equipment code and whether it is a usable label.

    The table is persisted: training reads it several times, and it has only one row per aircraft.
    """
    latest = day.latest().select("icao", "equipment")
    feats = behaviour_features(day.arrival)
    code = _code()
    known = F.col("equipment").isNotNull() & (code != "UNKNOWN")
    return (feats.join(latest, "icao", "left")
            .withColumn("equipment_code", F.when(known, code))
            .withColumn("missing_reason",
                        F.when(F.col("equipment").isNull(), F.lit("null"))
                        .when(code == "UNKNOWN", F.lit("unknown")))
            .persist())


def fit_model(train: DataFrame, seed: int = 7, trees: int = 40):
    indexer = StringIndexer(inputCol="equipment_code", outputCol="label", handleInvalid="keep")
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=trees,
                                    maxDepth=6, seed=seed)
    model = Pipeline(stages=[indexer, assembler, forest]).fit(train)
    labels = model.stages[0].labels
    to_code = IndexToString(inputCol="prediction", outputCol="predicted_equipment", labels=labels)
    return model, to_code


def held_out_accuracy(spark: SparkSession, folder: str, holdout: float = 0.25,
                      seed: int = 7) -> DataFrame:
    """Accuracy of the model on a hash-chosen share of labelled aircraft, with the majority baseline."""
    day = FlightDay(spark, folder)
    data = labelled_aircraft(day).where(F.col("equipment_code").isNotNull())
    bucket = (F.abs(F.xxhash64("icao")) % 1000) / 1000.0
    train, test = data.where(bucket >= holdout), data.where(bucket < holdout)
    model, to_code = fit_model(train, seed)
    scored = to_code.transform(model.transform(test))
    majority = train.groupBy("equipment_code").count().orderBy(F.desc("count"), "equipment_code").first()
    top = majority["equipment_code"] if majority else None
    return scored.agg(
        F.count(F.lit(1)).alias("test_aircraft"),
        F.avg((F.col("predicted_equipment") == F.col("equipment_code")).cast("double")).alias("accuracy"),
        F.avg((F.col("equipment_code") == F.lit(top)).cast("double")).alias("majority_accuracy"))


def equipment_imputation(spark: SparkSession, folder: str, seed: int = 7) -> DataFrame:
    """Predicted equipment for aircraft heard with null, Unknown or no registry equipment."""
    day = FlightDay(spark, folder)
    data = labelled_aircraft(day)
    train = data.where(F.col("equipment_code").isNotNull())
    model, to_code = fit_model(train, seed)
    targets = data.where(F.col("equipment_code").isNull())
    scored = to_code.transform(model.transform(targets))
    return scored.select(
        "icao", F.col("missing_reason").alias("reason"), "equipment", "predicted_equipment",
        F.array_max(vector_to_array("probability")).alias("confidence"),
        F.col("messages").cast("bigint").alias("messages"))
