"""Pipeline from raw documents to training sequences: filter, score, deduplicate, mask PII and pack.

Each stage is a function of ``(spark, docs, sf_dir)`` that processes the output of the previous stage. ``sf_dir`` is
the directory containing the corpus and its quality labels.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from cutline.llm.jaccard_join import drop_near_duplicates
from cutline.llm.packing import pack_documents
from cutline.llm.pii.detection import mask_pii, train_span_classifier
from cutline.llm.quality_classifier import filter_by_quality
from cutline.llm.quality_rules import filter_by_rules
from cutline.llm.queries import (
    select_boundary_records,
    train_corpus_quality_model,
    read_table,
)
from cutline.llm.tables import materialise_as_parquet


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outliers for their language and source."""
    return filter_by_rules(docs)


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop low-scoring documents. The model is trained on the raw corpus, as the rules remove negative examples."""
    return filter_by_quality(docs, train_corpus_quality_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Mask PII in every document and recompute ``n_chars``. No documents are dropped."""
    masked_df = mask_pii(docs, train_span_classifier(docs))
    return masked_df.withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its position in the training sequences and its token ids."""
    return select_boundary_records(pack_documents(docs), "ids")


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", remove_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise_as_parquet(stage(spark, docs, sf_dir))
    return docs
