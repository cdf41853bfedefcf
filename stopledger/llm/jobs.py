"""Ready-made text jobs: each takes a session and a tables folder and returns its whole result."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stopledger.llm import (
    bpe_tree,
    exact_dedup,
    html_text,
    packing,
    phrases,
    quality_model,
    resampling,
    rule_ledger,
    simhash_dedup,
    suffix_dedup,
    token_attribution,
    toxicity_model,
    winnowing,
)
from stopledger.llm.token_ids import broadcast_ranks
from stopledger.sources.tables import table_path


def _read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables, name))


#: A score from here on predicts label 1.
PREDICTED_FROM = 0.3


def _fold(folds: int) -> Column:
    """Fold of a document by the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def _predictions(scored: DataFrame, held_out: Column) -> DataFrame:
    return scored.select("doc.doc_id", "score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= PREDICTED_FROM).cast("int").alias("predicted")
    )


def _sha256(value: str | Column) -> Column:
    return F.sha2(value, 256)


def section_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Tokens of every document and of each of its lines."""
    counts = token_attribution.count_section_tokens(_read(spark, tables, "documents"), broadcast_ranks(spark), ["doc_id"])
    return counts.select("doc.doc_id", "n_tokens", "sections")


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of every document; labels of fold 0 of 5 are held out."""
    docs = _read(spark, tables, "documents")
    model = quality_model.fit_quality(docs, _read(spark, tables, "labels"), _fold(5) != 0)
    return _predictions(quality_model.score_quality(docs, model, ["doc_id"]), _fold(5) == 0)


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document; labels of fold 2 of 4 are held out."""
    docs = _read(spark, tables, "documents")
    model = toxicity_model.fit_toxicity(docs, _read(spark, tables, "labels"), _fold(4) != 2)
    return _predictions(toxicity_model.score_toxicity(docs, model, ["doc_id"]), _fold(4) == 2)


def repeated_text(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every document already occurs in earlier ones, and a digest of the rest."""
    cut = suffix_dedup.remove_repeated_text(_read(spark, tables, "documents"), ["doc_id"])
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return cut.select(
        "doc.doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), _sha256("kept").alias("kept_sha256")
    )


def benchmark_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Words of every document that it shares with benchmark items, and those items."""
    found = winnowing.find_benchmark_passages(_read(spark, tables, "documents"), _read(spark, tables, "benchmark"), ["doc_id"])
    return found.select(
        "doc.doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        _sha256(F.concat_ws(",", "items").cast("binary")).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def packed_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """All documents' token ids in packed training rows."""
    return packing.pack_tokens(_read(spark, tables, "documents"), broadcast_ranks(spark))


def quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Quality measurements of every document, the rules it fails, and whether training keeps it."""
    ledger = rule_ledger.rule_ledger(_read(spark, tables, "documents"), ["doc_id"])
    return ledger.select(
        "doc.doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        rule_ledger.fails(rule_ledger.BASE_POLICY).alias("base_failed"),
        (~rule_ledger.fails(rule_ledger.TRAINING_POLICY)).alias("kept"),
        "failures",
    )


def token_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    coded = bpe_tree.encode_and_decode(_read(spark, tables, "documents"), broadcast_ranks(spark), ["doc_id"])
    return coded.select(
        "doc.doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), _sha256("ids").alias("ids_sha256"), _sha256("decoded").alias("decoded_sha256")
    )


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint of every document and the smallest id in its group of near-duplicates."""
    groups = simhash_dedup.near_duplicate_groups(_read(spark, tables, "documents"), ["doc_id"])
    return groups.select("doc.doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def page_text(spark: SparkSession, tables: str) -> DataFrame:
    """The article text of every web page."""
    texts = html_text.extract_main_text(_read(spark, tables, "pages"), ["page_id", "url"])
    return texts.select("doc.page_id", "doc.url", "text", F.char_length("text").cast("long").alias("n_chars"))


def phrase_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """Each language's 2,000 phrases that most exceed the chance of their parts."""
    return phrases.collocations(phrases.frequent_phrases(_read(spark, tables, "documents")))


def equal_texts(spark: SparkSession, tables: str) -> DataFrame:
    """For every document, the one that stays of all with the same text."""
    groups = exact_dedup.group_equal_texts(_read(spark, tables, "documents"), ["doc_id"])
    return groups.select("doc.doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def benchmark_like_documents(spark: SparkSession, tables: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark texts."""
    drawn = resampling.draw_like(_read(spark, tables, "documents"), _read(spark, tables, "benchmark"), ["doc_id"], percent=10, seed=2024)
    return drawn.select("doc.doc_id", "n_features", "weight", "score", "rank")
