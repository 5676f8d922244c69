"""Pipeline from raw documents to training sequences: filter, deduplicate, mix and pack.

Every stage takes a session, the output of the previous stage, and the directory of the input tables.
All stages but the last preserve the input schema. Null and empty texts, long texts, null ids, duplicate
rows and empty tables are handled as documented by the operator that each stage calls.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.llm.exact_dedup import drop_exact_duplicates
from tallyloom.llm.jaccard_join import drop_near_duplicates
from tallyloom.llm.mixing import assign_cyclic_weights, mix_sources
from tallyloom.llm.packing import pack_documents
from tallyloom.llm.quality import drop_low_quality
from tallyloom.llm.queries import (
    MIN_QUALITY_SCORE,
    SOURCE_WEIGHTS,
    read_training_labels,
    load_training_vocabulary,
)
from tallyloom.llm.tables import read_corpus
from tallyloom.plans.staging import new_scratch_path, scratch_scope
from tallyloom.sources.tables import write_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects. Without training labels, all documents are kept."""
    return drop_low_quality(
        docs, read_training_labels(spark, sf_dir), MIN_QUALITY_SCORE
    )


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping one row with the largest id. Null is treated as empty."""
    return drop_exact_duplicates(docs, keep="largest")


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per connected component of near-duplicates. Texts without words are kept."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample each source, including null, to its target weight, and shuffle the documents."""
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk every row, including each duplicate, and pack the chunks into 4096-token sequences."""
    return pack_documents(docs, load_training_vocabulary())


STAGES = [
    ("quality", keep_good),
    ("exact_dedup", keep_one_copy),
    ("near_dedup", keep_one_near_copy),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``. Each stage writes to the shared scratch directory for the next to read."""
    docs = read_corpus(spark, sf_dir)
    for name, apply_stage in STAGES:
        output_path = new_scratch_path(spark, name)
        with scratch_scope(spark):
            docs = write_table(apply_stage(spark, docs, sf_dir), output_path)
    return docs
