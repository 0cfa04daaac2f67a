"""Jobs that take ``(spark, source_dir)`` and run one operator on a corpus with standard settings.

The source directory holds ``documents``, ``labels`` and ``embeddings``. Where an operator's output
is as large as the corpus, the job reports counts and SHA-256 digests so that runs can be compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.bpe import decode, encode, load_tokenizer
from starloom.llm.corpus import WORD_PATTERN, read_table
from starloom.llm.fingerprints import fingerprint
from starloom.llm.jaccard_join import cluster_near_duplicates
from starloom.llm.language_id import identify_language, train_language_model
from starloom.llm.mixing import assign_cyclic_weights, compute_mixing_plan
from starloom.llm.neighbours import nearest_neighbours
from starloom.llm.quality import score_quality, train_quality_model
from starloom.llm.secret_scan import (
    PATTERNS,
    RANDOM,
    find_secrets,
    labelled_tokens,
    spans_as_text,
    train_secret_model,
)
from starloom.llm.substring_dedup import remove_repeated_passages
from starloom.llm.token_counts import TokenLedger, count_document_tokens
from starloom.sources.warehouse import Warehouse

TOKENIZER = "byte_bpe_50k"
COUNTED_TOKENIZERS = (TOKENIZER, "byte_bpe_multi_50k")
SOURCE_WEIGHT_CYCLE = (1, 2, 3)
QUERY_SPACING = 20


def held_out() -> Column:
    """Return whether a document is in the third of the corpus held out for model evaluation."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def substring_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's word count, count of words removed as duplicates, and digest of the rest."""
    cleaned = remove_repeated_passages(read_table(spark, source_dir, "documents"))
    normalized_text = F.array_join(
        F.regexp_extract_all("kept_text", F.lit(WORD_PATTERN), 0), " "
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def bpe_round_trip(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    tokenizer = load_tokenizer(TOKENIZER, tokenizer_dir)
    documents = read_table(spark, source_dir, "documents")
    return documents.select("doc_id", encode(tokenizer).alias("ids")).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2(decode(tokenizer), 256).alias("decoded_sha256"),
    )


def token_totals(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Commit the inserts, updates and deletes since the last run and return the token totals."""
    tokenizers = [load_tokenizer(name, tokenizer_dir) for name in COUNTED_TOKENIZERS]
    counts = count_document_tokens(
        read_table(spark, source_dir, "documents"), tokenizers
    )
    ledger = TokenLedger(Warehouse(spark, warehouse_dir))
    ledger.commit_snapshot(ledger.next_batch(), counts)
    return ledger.totals()


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's fingerprint."""
    documents = read_table(spark, source_dir, "documents")
    return documents.select("doc_id", fingerprint().alias("fingerprint"))


def secret_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's pattern match counts, a digest of those matches, and all secret spans."""
    documents = read_table(spark, source_dir, "documents")
    scanned = find_secrets(documents, train_secret_model(labelled_tokens(documents)))

    def count_secrets(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    pattern_matches = F.filter("secrets", lambda span: span["kind"] != RANDOM)
    return scanned.select(
        "doc_id",
        *(count_secrets(kind).alias(f"n_{kind}") for kind, *_ in PATTERNS),
        F.sha2(spans_as_text(pattern_matches), 256).alias("base_sha256"),
        spans_as_text(F.col("secrets")).alias("spans"),
    )


def language_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out documents."""
    documents = read_table(spark, source_dir, "documents")
    predictions = identify_language(
        documents, train_language_model(documents.filter(~held_out()))
    )
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours among all embeddings for every 20th id."""
    embeddings = read_table(spark, source_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % QUERY_SPACING == 0)
    )


def near_duplicate_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's shingle count and the minimum id in its near-duplicate cluster."""
    clusters = cluster_near_duplicates(read_table(spark, source_dir, "documents"))
    return clusters.select("doc_id", "n_shingles", "component_id")


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    documents = read_table(spark, source_dir, "documents")
    labels = read_table(spark, source_dir, "labels").filter(~held_out())
    scored = score_quality(documents, train_quality_model(documents, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return how many words each document contributes to a mix the same size as the corpus."""
    documents = read_table(spark, source_dir, "documents")
    plan = compute_mixing_plan(
        documents, assign_cyclic_weights(documents, SOURCE_WEIGHT_CYCLE)
    )
    sampled_words = F.col("size") * F.col("copies")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words.alias("taken")
    )


_JOBS = (
    substring_dedup,
    near_duplicate_components,
    document_fingerprints,
    quality_scores,
    language_predictions,
    secret_report,
    source_mix,
    bpe_round_trip,
    token_totals,
    embedding_neighbours,
)

JOBS = {job.__name__: job for job in _JOBS}
