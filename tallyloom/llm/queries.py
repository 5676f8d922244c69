"""Queries that run each corpus operator on a full table with production settings and return a compact result."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.columns import text_or_empty, word_count
from tallyloom.llm.conversations import repair_conversations, explode_repaired_turns
from tallyloom.llm.embedding_dedup import cluster_by_embedding
from tallyloom.llm.exact_dedup import mark_exact_duplicates
from tallyloom.llm.fingerprints import fingerprint_documents
from tallyloom.llm.jaccard_join import cluster_by_jaccard
from tallyloom.llm.line_dedup import remove_repeated_lines
from tallyloom.llm.mixing import assign_cyclic_weights, plan_mix
from tallyloom.llm.packing import pack_documents
from tallyloom.llm.quality import score_quality
from tallyloom.llm.secret_scan import RULES, find_secrets
from tallyloom.llm.sharding import assign_shards
from tallyloom.llm.substring_dedup import remove_repeated_substrings
from tallyloom.llm.tables import read_corpus
from tallyloom.llm.tokens import Vocabulary
from tallyloom.llm.whitening import whiten_embeddings

NUM_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
SOURCE_WEIGHTS = (1, 2, 3)
MIN_QUALITY_SCORE = 0.3


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set whose labels are reserved for evaluating the classifier."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_corpus(spark, folder, "labels").where(~is_held_out())


def load_training_vocabulary() -> Vocabulary:
    return Vocabulary.load("word_bpe_49k.json", end_id=2, by_word=True)


def embedding_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's number of near-duplicates (cosine similarity >= 0.9) and its connected component."""
    return cluster_by_embedding(read_corpus(spark, folder, "embeddings")).select(
        "vec_id",
        "n_links",
        F.col("class_id").alias("component_id"),
        F.col("vec_id").eqNullSafe(F.col("class_id")).alias("kept"),
    )


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each document is covered by previously seen 100-byte substrings, with a hash of the rest."""
    return remove_repeated_substrings(
        read_corpus(spark, folder), carry=["doc_id"]
    ).select(
        "doc_id",
        "n_bytes",
        *_removal_stats("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        "removed",
    )


def ring_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to 40 shards whose row counts differ by at most one, with each document's size and checksum."""
    records = read_corpus(spark, folder).select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD_BYTES).alias(
            "size"
        ),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    # Shard loads depend on all rows, so a document's assignment after adding a shard cannot be derived from it alone.
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assign_shards(records, NUM_SHARDS).select(
        *records.columns, "shard", "slot", grown_shard, "home_shard"
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the largest id among its exact duplicates, ignoring ASCII case."""
    return mark_exact_duplicates(
        read_corpus(spark, folder), keep="largest", carry=["doc_id"]
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove previously seen lines from each document, except short and rare ones, and report the removed spans."""
    deduplicated = remove_repeated_lines(read_corpus(spark, folder), carry=["doc_id"])
    return deduplicated.select(
        "doc_id", "n_lines", *_removal_stats("n_runs"), "removed", "text"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of being high quality, training on the labels outside the holdout set."""
    scored = score_quality(
        read_corpus(spark, folder),
        read_training_labels(spark, folder),
        carry=["doc_id"],
    )
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece in 4096-token sequences, with a checksum of its token ids."""
    return pack_documents(
        read_corpus(spark, folder), load_training_vocabulary()
    ).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return the secret spans in each document, with per-rule counts and a hash of the rules' full-match spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_secrets(
        read_corpus(spark, folder), carry=["doc_id"], whole_matches=True
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(rule.kind)).cast("long").alias(f"n_{rule.kind}")
            for rule in RULES
        ),
        F.sha2(format_spans(filter_by_kind(*(rule.kind for rule in RULES))), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sampled word count per document, with round-robin source weights 1, 2, 3 and at most three copies."""
    docs = read_corpus(spark, folder).select(
        "doc_id", "source", word_count(text_or_empty()).alias("size")
    )
    planned = plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), F.col("size"))
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return planned.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's number of near-duplicates (word 5-gram Jaccard similarity >= 0.8) and its cluster."""
    return cluster_by_jaccard(read_corpus(spark, folder))


def text_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint each document with 128 weighted samples of its words, for comparison with any other document."""
    return fingerprint_documents(read_corpus(spark, folder), carry=["doc_id"])


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Apply PCA whitening: centre the vectors, project onto the principal axes and scale to identity covariance."""
    return whiten_embeddings(read_corpus(spark, folder, "embeddings"), carry=["vec_id"])


def repaired_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Return all conversation turns after the minimum-cost edits that make user and assistant roles alternate."""
    return explode_repaired_turns(
        repair_conversations(read_corpus(spark, folder, "conversations"))
    )


def _removal_stats(count_alias: str) -> tuple[Column, Column]:
    total_removed = F.aggregate(
        "removed", F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return total_removed.alias("n_removed"), F.size("removed").cast("long").alias(
        count_alias
    )
