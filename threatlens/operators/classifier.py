"""Scenario classifier: predict an incident's scenario from its narrative and
indicator type with a Spark ML pipeline (tokens, hashed term counts, one-hot
indicator type, multinomial logistic regression). Training and prediction are
distributed; the model is saved for reuse."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (HashingTF, IDF, IndexToString, OneHotEncoder, RegexTokenizer, StringIndexer,
                                StringIndexerModel, VectorAssembler)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUM_FEATURES = 1 << 16


@dataclass
class ScenarioModel:
    features: PipelineModel
    labels: StringIndexerModel

    def predict(self, incidents: DataFrame) -> DataFrame:
        """``predicted_label`` per incident; reads only narrative and indicator type."""
        inputs = incidents.select("incident_id", F.coalesce("narrative", F.lit("")).alias("narrative"),
                                  F.coalesce("indicator_type", F.lit("unknown")).alias("indicator_type"))
        scored = self.features.transform(inputs)
        back = IndexToString(inputCol="prediction", outputCol="predicted_label", labels=self.labels.labels)
        return back.transform(scored).select("incident_id", "predicted_label")

    def save(self, path: str) -> None:
        self.features.write().overwrite().save(f"{path}/features")
        self.labels.write().overwrite().save(f"{path}/labels")

    @staticmethod
    def load(path: str) -> "ScenarioModel":
        return ScenarioModel(PipelineModel.load(f"{path}/features"), StringIndexerModel.load(f"{path}/labels"))


def train_scenario_model(train: DataFrame, label_col: str = "scenario_label") -> ScenarioModel:
    """Fit on labelled incidents (narrative NULL read as '')."""
    labels = StringIndexer(inputCol=label_col, outputCol="label").fit(train)
    data = labels.transform(train.select(
        F.coalesce("narrative", F.lit("")).alias("narrative"),
        F.coalesce("indicator_type", F.lit("unknown")).alias("indicator_type"), label_col))
    stages = [
        RegexTokenizer(inputCol="narrative", outputCol="tokens", pattern="[^a-z0-9_]+", toLowercase=True),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=NUM_FEATURES),
        IDF(inputCol="tf", outputCol="tfidf", minDocFreq=2),
        StringIndexer(inputCol="indicator_type", outputCol="type_idx", handleInvalid="keep"),
        OneHotEncoder(inputCol="type_idx", outputCol="type_vec", handleInvalid="keep"),
        VectorAssembler(inputCols=["tfidf", "type_vec"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=60, regParam=0.01,
                           elasticNetParam=0.0, family="multinomial"),
    ]
    return ScenarioModel(Pipeline(stages=stages).fit(data), labels)


def split_by_time(incidents: DataFrame, cutoff: str) -> tuple[DataFrame, DataFrame]:
    """Distinct incidents created before ``cutoff`` (a UTC time, training, with label)
    and on or after it (test, without label)."""
    distinct = incidents.select("incident_id", "created_at", "narrative", "indicator_type", "scenario_label").distinct()
    at = F.lit(dt.datetime.fromisoformat(cutoff).replace(tzinfo=dt.timezone.utc))
    train = distinct.where(F.col("created_at") < at).select("incident_id", "narrative", "indicator_type",
                                                           "scenario_label")
    test = distinct.where(F.col("created_at") >= at).select("incident_id", "narrative", "indicator_type")
    return train, test


def accuracy(predictions: DataFrame, incidents: DataFrame) -> float:
    labels = incidents.select("incident_id", "scenario_label").distinct()
    row = (predictions.join(labels, "incident_id")
           .agg(F.avg((F.col("predicted_label") == F.col("scenario_label")).cast("double")).alias("acc")).first())
    return float(row["acc"] or 0.0)
