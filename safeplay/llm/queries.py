"""The corpus jobs over a folder of tables, one row per document, vector or conversation.

Each function takes ``(spark, folder)``, applies one operator of this package
to a whole table and reduces its output to counts and digests that are cheap
to store and compare.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from safeplay.llm import secret_scan
from safeplay.llm.bpe_codec import BpeCodec
from safeplay.llm.decontamination import contamination
from safeplay.llm.license_scan import license_notices
from safeplay.llm.near_duplicates import near_duplicates
from safeplay.llm.personal_data import KINDS, personal_data
from safeplay.llm.quality_rules import POLICIES, passes, rule_ledger
from safeplay.llm.secret_scan import secrets
from safeplay.llm.spans import listed, of_kind
from safeplay.llm.token_counts import TokenCounter
from safeplay.llm.toxicity import fit_toxicity
from safeplay.llm.vector_duplicates import vector_duplicates

CONTEXT_TOKENS = 1024


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Size of each document in bytes and tokens, and whether it exceeds the context length."""
    text = F.coalesce("text", F.lit(""))
    return (_table(spark, folder, "documents")
            .select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
                    TokenCounter(spark, _vocabulary_path()).count("text").alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of each document with digests of its token ids and of the text decoded from them."""
    codec = BpeCodec(spark, _vocabulary_path())
    return (_table(spark, folder, "documents")
            .select("doc_id", codec.round_trip(F.coalesce("text", F.lit(""))).alias("both")).select("doc_id", "both.*")
            .select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                    F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                    F.sha2(F.encode("decoded", "utf-8"), 256).alias("decoded_sha256")))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's shingle count and the group of near-duplicates it belongs to."""
    return near_duplicates(_table(spark, folder, "documents"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats passages of benchmark items, and of which."""
    found = contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """License labels of each document, with the places of the fixed phrases."""
    labels = lambda only: F.array_join(F.sort_array(F.collect_set(F.when(only, F.col("label")))), ",")
    exact = F.coalesce("exact", F.lit(False))
    return (license_notices(_table(spark, folder, "documents")).groupBy("doc_id")
            .agg(F.max("n_words").alias("n_words"), F.count_if(exact).alias("n_base"),
                 F.min(F.when(exact, F.col("start"))).alias("first_word"),
                 F.max(F.when(exact, F.col("start"))).alias("last_word"),
                 labels(exact).alias("base_labels"), labels(F.lit(True)).alias("labels"),
                 F.coalesce(F.max("score"), F.lit(0.0)).alias("score")))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of each document: counts of the known forms, their digest, and all spans."""
    found = _table(spark, folder, "documents").select("doc_id", secrets("text").alias("s"))
    return found.select("doc_id", *(F.size(of_kind("s", (k,))).cast("long").alias(f"n_{k}") for k in secret_scan.KNOWN_KINDS),
                        F.sha2(listed(of_kind("s", secret_scan.KNOWN_KINDS)), 256).alias("base_sha256"),
                        listed("s").alias("spans"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of each document: counts and digest of the strict forms, and all spans."""
    found = _table(spark, folder, "documents").select("doc_id", personal_data("text").alias("s"))
    return found.select("doc_id", *(F.size(of_kind("s", (k,))).cast("long").alias(f"n_{k}") for k in KINDS),
                        F.sha2(listed(of_kind("s", KINDS)), 256).alias("base_sha256"), listed("s").alias("spans"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document by a model that never saw the held-out fifth of the labels."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    documents, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = fit_toxicity(documents, labels.where(~held_out))
    return (documents.select("doc_id", held_out.alias("held_out"), model.score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's number of near-duplicates and the group that links form."""
    return vector_duplicates(_table(spark, folder, "embeddings"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements of each document, the rules it fails and whether the current policy keeps it."""
    return (rule_ledger(_table(spark, folder, "documents"))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    (~passes(POLICIES[1])).alias("base_failed"), passes(POLICIES[max(POLICIES)]).alias("kept"), "failures"))
