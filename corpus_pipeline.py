"""Prepares a text corpus for training: drops toxic and poor documents, keeps one of each class
of near duplicates, mixes the sources to their target weights and encodes the result.

Each stage takes the session, the documents that the stage before kept and the data folder.
Its result is written before the next stage starts. A run that is given a folder for these results
continues after the last stage that ended there.

No stage drops a document for a null: a null text counts as an empty one, and a null id or source as
a value like others. Repeated rows are judged alike, and one of them passes the third stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatwise.llm import jobs, mixing, quality, toxicity
from heatwise.llm.ngram_join import near_duplicates
from heatwise.session import table_path, work_path
from heatwise.sources.commits import CommitLog


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps documents with a toxicity score below one half."""
    model = jobs.toxicity_model(spark, folder)
    rows = toxicity.score_toxicity(docs.select(F.struct("*").alias("row"), "text"), model)
    return rows.where("score < 0.5").select("row.*")


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps documents that pass the standard quality policy."""
    entries = quality.ledger(docs.select(F.struct("*").alias("row"), "text"), id_column="row")
    return entries.where(quality.passes("standard")).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document of the smallest id of each class of near duplicates: five-word
    shingles, similarity 0.8. Different texts that share an id count as different documents."""
    keyed = docs.select(F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key"), "text", F.struct("*").alias("row"))
    first = near_duplicates(keyed, "key").where("key = component_id").select("key")
    return keyed.select("key", "row").join(first, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats or leaves out documents so that each source comes near its target share."""
    return mixing.mixed_rows(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token count and digests of each document of the mix."""
    return jobs.token_digests(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("source mixture", mix_sources),
    ("token encoding", encode_texts),
]


def run(spark: SparkSession, folder: str, results: str | None = None) -> DataFrame:
    """All stages over the documents of ``folder``. ``results`` is a shared folder for what each
    stage returns, by default a new one; stages that have ended there are not run again."""
    results = (results or work_path(spark, "corpus")).rstrip("/")
    log = CommitLog(spark, f"{results}/commits")
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        part = log.parts().get(name)
        if part is None:
            part = f"{name.replace(' ', '-')}-{uuid.uuid4().hex}"
            stage(spark, docs, folder).write.parquet(f"{results}/{part}")
            log.commit({name: part})
        docs = spark.read.parquet(f"{results}/{part}")
    return docs
