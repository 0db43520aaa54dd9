"""Jobs that run the text operators over the tables of a data folder: ``documents`` (doc_id,
text, source), ``pages`` (page_id, url, html) and ``labels`` (doc_id, quality, toxic).

Each takes the session and the folder and returns one row per row of its table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heatwise.llm import bpe, lexical_search, mixing, quality, selection, toxicity, warc
from heatwise.llm.common_lines import drop_common_lines
from heatwise.llm.main_text import extract_main_text
from heatwise.llm.ngram_join import near_duplicates
from heatwise.session import stored, table_path, work_path

VOCABULARY_FILE = "byte_bpe_50k.json"


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "documents"))


def _pages(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "pages"))


def _labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "labels"))


def held_out(id_column: str = "doc_id") -> Column:
    """A fifth of all ids, kept out of training to measure a classifier on."""
    return F.pmod(F.crc32(F.col(id_column).cast("string")), F.lit(5)) == 0


def quality_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements and rule failures of every document, and whether the standard policy keeps
    it."""
    rows = quality.ledger(_documents(spark, folder))
    verdicts = [(~quality.passes("base")).alias("base_failed"), quality.passes("standard").alias("kept")]
    return rows.select("doc_id", *quality.MEASURES, *verdicts, "failures")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the class of texts it is linked to: 3-word shingles, similarity 0.9."""
    return near_duplicates(_documents(spark, folder), shingle=3, similarity="0.9")


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page."""
    pages = extract_main_text(_pages(spark, folder).select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def toxicity_model(spark: SparkSession, folder: str, max_labels: int = 20_000) -> toxicity.ToxicityModel:
    """The classifier fitted on labelled documents that aren't held out, at most ``max_labels``,
    chosen by a hash of their id."""
    labels = _labels(spark, folder).where(~held_out() & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    labels = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labels)
    docs = _documents(spark, folder).select("doc_id", "text").join(F.broadcast(labels), "doc_id")
    return toxicity.fit_toxicity(stored(docs, "labelled-texts"), max_rows=max_labels)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document."""
    docs = _documents(spark, folder).select("doc_id", "text")
    rows = toxicity.score_toxicity(docs, toxicity_model(spark, folder))
    return rows.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def encoded_documents(spark: SparkSession, folder: str, vocabulary_path: str | None = None) -> DataFrame:
    """Token count and digests of every document's token ids and of the text they decode to.
    ``vocabulary_path`` defaults to the byte-level vocabulary in the folder TOKENIZER_DIR."""
    return token_digests(_documents(spark, folder), vocabulary_path)


def token_digests(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """Encodes and decodes the texts of ``docs``; digests tell whether two runs agree."""
    vocabulary = bpe.read_vocabulary(vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    tokens = stored(bpe.encode(docs, vocabulary), "tokens")  # so that no task needs two Python workers
    rows = bpe.decode(tokens, vocabulary)
    return rows.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def selection_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How much more each document reads like those labelled good than like all documents."""
    good = _labels(spark, folder).where("quality = 1").select("doc_id")
    return selection.cross_entropy_difference(_documents(spark, folder), good)


def page_archives(spark: SparkSession, folder: str, archives: str | None = None) -> DataFrame:
    """Writes every page to web archives, reads them back and lists their records. ``archives``
    defaults to a new folder under the session's checkpoint folder."""
    written = warc.write_archives(_pages(spark, folder), archives or work_path(spark, "warc"))
    kind = F.when(F.col("refers_to").isNull(), "response").otherwise("revisit")
    return warc.read_archives(written, payload=False).select(
        F.col("id").cast("bigint").alias("page_id"), "payload_bytes", "payload_digest", kind.alias("record_type"),
        F.col("refers_to").cast("bigint").alias("refers_to"),
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document enter a mix of one and a half times all words."""
    return mixing.mixture(_documents(spark, folder))


def line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that ten documents or more share; a digest stands for
    what is left."""
    rows = drop_common_lines(_documents(spark, folder))
    return rows.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item, which shows whether the corpus
    holds it."""
    items = spark.read.parquet(table_path(folder, "benchmark"))
    return lexical_search.search(lexical_search.build_index(_documents(spark, folder)), items)
