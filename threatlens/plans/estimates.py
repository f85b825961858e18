"""Approximate reports and the learned scenario classifier over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threatlens.operators import approx, classifier
from threatlens.session import run_folder
from threatlens.sources.tables import read_table

CLASSIFIER_CUTOFF = "2026-03-01 00:00:00"


def approx_blast_radius(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct accounts per incident indicator value."""
    return approx.approx_blast_radius(read_table(spark, tables_dir, "incidents"))


def approx_signal_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of signal values per type."""
    return approx.approx_signal_quantiles(read_table(spark, tables_dir, "risk_signals"))


def approx_heavy_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten indicator values carried by the most incidents."""
    return approx.approx_heavy_indicators(read_table(spark, tables_dir, "incidents"), k=10)


APPROX_BLAST_RADIUS_SQL = """SELECT indicator_value, CAST(count(DISTINCT account_id) AS DOUBLE) AS est_accounts,
  count(*) AS n_incidents FROM incidents WHERE indicator_value IS NOT NULL GROUP BY indicator_value"""

APPROX_HEAVY_INDICATORS_SQL = """SELECT indicator_value, CAST(count(*) AS DOUBLE) AS est_count FROM incidents
WHERE indicator_value IS NOT NULL GROUP BY indicator_value ORDER BY count(*) DESC, indicator_value LIMIT 10"""


def scenario_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on incidents before the cutoff, save the model, predict the later ones; the
    accuracy on these is saved next to the model."""
    incidents = read_table(spark, tables_dir, "incidents")
    train, test = classifier.split_by_time(incidents, CLASSIFIER_CUTOFF)
    model = classifier.train_scenario_model(train)
    path = f"{run_folder(spark, 'scenario_model')}/model"
    model.save(path)
    predicted = classifier.ScenarioModel.load(path).predict(test)
    accuracy = classifier.accuracy(predicted, incidents)
    spark.createDataFrame([(CLASSIFIER_CUTOFF, accuracy)], "cutoff STRING, accuracy DOUBLE").write.json(f"{path}/accuracy")
    return predicted
