"""Prepares a text corpus for training: five stages from raw documents to token ids.

    corpus_pipeline.run(spark, "/data/corpus").write.parquet("/data/tokens")

Each stage takes the documents that the one before it kept, and its result is
written as Parquet before the next one reads it, so executors lost in one stage
never cost the work of another.  Documents may have further columns of any name,
repeated or null ids, and null or empty texts.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from safeplay.llm.bpe_codec import BpeCodec
from safeplay.llm.decontamination import contamination
from safeplay.llm.near_duplicates import near_duplicates
from safeplay.llm.personal_data import personal_data, redacted
from safeplay.llm.toxicity import fit_toxicity
from safeplay.session import stored


def _free(docs: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``docs`` has it."""
    while name.lower() in map(str.lower, docs.columns):
        name += "_"
    return name


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a number for each row, as ids may repeat or be null, and the number's column.
    They are stored, since Spark could number the rows differently each time it reads them."""
    row = _free(docs, "corpus_row")
    return stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered_documents"), row


def _without(docs: DataFrame, row: str, removed: DataFrame) -> DataFrame:
    """Numbered ``docs`` less the rows in ``removed``, which is stored first: Spark then knows its
    size, and need not shuffle the texts where few documents go."""
    return docs.join(stored(removed.select(row), "removed_documents"), row, "left_anti").drop(row)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that a model, fitted on the labels in ``sf_dir``, finds likelier toxic than not."""
    model = fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    docs, row = _numbered(docs)
    return _without(docs, row, docs.select(row, model.score("text").alias("score")).where("score >= 0.5"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates: the one with the smallest id, null last."""
    docs, row = _numbered(docs)
    groups = near_duplicates(docs, id=row).select(F.col(row).alias("row"), "component_id")
    groups = stored(groups.join(docs.select(F.col(row).alias("row"), "doc_id"), "row"), "document_groups")
    first = groups.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first"))
    return _without(docs, row, groups.join(first.select("first.row"), "row", "left_anti").withColumnRenamed("row", row))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents of which a twentieth or more repeats passages of the benchmark in ``sf_dir``."""
    docs, row = _numbered(docs)
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _without(docs, row, contamination(docs, benchmark, id=row).where("contaminated"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data in texts by its kind, such as ``<email>``; all documents stay.
    A column ``n_chars``, where there is one, is brought up to date."""
    spans = _free(docs, "spans")
    text = docs.withColumn(spans, personal_data("text")).withColumn("text", redacted("text", spans)).drop(spans)
    return text.withColumns({c: F.length("text").cast(docs.schema[c].dataType) for c in docs.columns if c == "n_chars"})


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each text, and whether decoding them gives the text back; null for a null text."""
    codec = BpeCodec(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return (docs.select("doc_id", "lang", "source", "text", codec.round_trip("text").alias("tokens"))
            .select("doc_id", "lang", "source", F.col("tokens.ids").alias("token_ids"), F.size("tokens.ids").alias("n_tokens"),
                    F.col("tokens.decoded").eqNullSafe(F.col("text")).alias("exact")))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents in ``sf_dir`` and returns the last stage's result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus_{name}")
    return docs
