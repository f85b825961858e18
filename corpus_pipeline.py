"""From raw documents to token files: the corpus operators in a row.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame; `run` writes each result as
a table, which the next stage reads as its documents. All stages but the last return the
columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlens.llm import decontamination, encoding, language, mixing, near_duplicates, token_files
from threatlens.llm.frames import written
from threatlens.llm.queries import TOKENIZER, TOKENIZER_IDS
from threatlens.session import run_folder
from threatlens.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents in which no language holds half of the words."""
    return language.known_language(docs, language.train_on_sample(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold ten consecutive words of a benchmark item."""
    found = decontamination.find_contamination(docs.select(docs.columns), read_table(spark, tables_dir, "benchmark"))
    return found.where(~F.col("contaminated")).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that the sources come to their target weights."""
    return mixing.mixed(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Writes the token files; returns their index."""
    folder = run_folder(spark, "token-files")
    index = token_files.write_token_files(docs, encoding.tokenizer_file(TOKENIZER), folder, vocabulary=TOKENIZER_IDS)
    return index.withColumn("folder", F.lit(folder))


STAGES = [("language", identify_language), ("near_duplicates", drop_near_duplicates),
          ("decontamination", decontaminate), ("mixture", mix), ("token_files", write_tokens)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the table `documents`; returns the index of the token files."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
