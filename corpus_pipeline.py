"""Prepare a corpus for training: from raw documents to token ids.

Each stage takes a session, the documents left by the stage before and the tables folder, and returns
documents with the same columns; the last one returns their tokens.  ``run`` writes every stage's
result to the shared folder and reads it again, so a lost executor costs at most one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopledger.llm import bpe_tree, simhash_dedup, suffix_dedup, toxicity_model, winnowing
from stopledger.llm.token_ids import broadcast_ranks
from stopledger.session import new_run_folder
from stopledger.sources.tables import table_path

#: Documents that score as high are toxic.
TOXIC_FROM = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Leave out documents that a classifier, fitted on the labelled ones, finds toxic."""
    labels = spark.read.parquet(table_path(tables, "labels"))
    model = toxicity_model.fit_toxicity(docs, labels, F.lit(True))
    return toxicity_model.score_toxicity(docs, model, docs.columns).where(F.col("score") < TOXIC_FROM).select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one row of every group of near-duplicates, with the smallest id; rows count one by one, whatever their ids."""
    return simhash_dedup.first_of_near_duplicates(docs, docs.columns).select("doc.*")


def cut_repeated_text(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut passages that an earlier document has; a document stays even if nothing is left of it."""
    cut = suffix_dedup.remove_repeated_text(docs, [c for c in docs.columns if c != "text"], whole_characters=True)
    left = cut.select("doc.*", F.col("kept").cast("string").alias("text"))
    return left.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Leave out documents that share a passage with a benchmark item."""
    benchmark = spark.read.parquet(table_path(tables, "benchmark"))
    return winnowing.find_benchmark_passages(docs, benchmark, docs.columns).where("n_hit = 0").select("doc.*")


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids (little-endian unsigned 32-bit) of every document, and whether they decode to its text."""
    coded = bpe_tree.encode_and_decode(docs, broadcast_ranks(spark), ["doc_id", "lang", "source", "text"])
    whole = F.col("decoded") == F.coalesce(F.col("doc.text"), F.lit("")).cast("binary")
    return coded.select(
        "doc.doc_id", "doc.lang", "doc.source", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", whole.alias("decodes")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated text", cut_repeated_text),
    ("benchmark decontamination", drop_benchmark_copies),
    ("token ids", encode),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    folder = new_run_folder(spark, "corpus")
    docs = spark.read.parquet(table_path(tables, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
