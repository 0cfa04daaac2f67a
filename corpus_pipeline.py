"""Prepare raw documents for LLM training: filter, deduplicate, redact, mix and tokenize.

Each stage takes the Spark session, the previous stage's output and the source table directory.
Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.bpe import decode, encode, load_tokenizer
from starloom.llm.corpus import read_table, text_of
from starloom.llm.jaccard_join import drop_near_duplicates
from starloom.llm.jobs import SOURCE_WEIGHT_CYCLE, TOKENIZER, held_out
from starloom.llm.mixing import assign_cyclic_weights, resample_documents
from starloom.llm.quality import filter_by_quality, train_quality_model
from starloom.llm.secret_scan import labelled_tokens, redact_secrets, train_secret_model
from starloom.scratch import Scratch, materialize, releasing_results


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a classifier trained on ``labels``. Without labels, all are kept."""
    labels = read_table(spark, sf_dir, "labels").filter(~held_out())
    return filter_by_quality(docs, train_quality_model(docs, labels))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the first document of each group.

    Documents with no words are always kept.
    """
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets in each document and recompute ``n_chars``. No document is dropped."""
    redacted = redact_secrets(docs, train_secret_model(labelled_tokens(docs)))
    return redacted.withColumn("n_chars", F.length("text").cast("bigint"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight, preserving document ids."""
    return resample_documents(docs, assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as token ``ids`` (empty for null text) and flag whether they round-trip."""
    tokenizer = load_tokenizer(TOKENIZER)
    metadata_columns = ("doc_id", "lang", "source")
    encoded = docs.select(
        *metadata_columns,
        F.sha2(text_of(), 256).alias("text_sha256"),
        encode(tokenizer).alias("ids"),
    )
    return encoded.select(
        *metadata_columns,
        "ids",
        F.size("ids").cast("bigint").alias("n_tokens"),
        (F.sha2(decode(tokenizer), 256) == F.col("text_sha256")).alias("round_trips"),
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("ngram_jaccard_join", deduplicate),
    ("secret_scan", redact),
    ("source_mixing", mix),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing intermediate results to shared scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with Scratch(spark) as scratch:
        for _, stage in upstream_stages:
            with releasing_results():
                docs = scratch.keep(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
