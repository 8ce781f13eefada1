"""From raw documents to a tokenised training corpus, in five stages.

Each stage is a function of (spark, docs, folder) and works on what the stage
before kept. ``folder`` holds the tables ``documents``, ``labels`` and
``benchmark``. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pallium.config import run_folder
from pallium.llm import decontamination, jaccard_join, mixing, token_records, toxicity
from pallium.llm.queries import END_ID, tokenizer_file
from pallium.llm.tables import id_fold, read


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a classifier, trained on the labelled ones, doesn't call toxic."""
    labels = read(spark, folder, "labels").where(id_fold(F.col("doc_id"), 5) != 0)
    return toxicity.without_toxic(docs, toxicity.train(docs, labels))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return jaccard_join.first_of_each_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that don't quote the benchmark."""
    return decontamination.without_contaminated(docs, read(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mixture of sources takes them."""
    return mixing.mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Record files of token ids; per record, a digest read back from its file."""
    out = run_folder(spark, "training-corpus")
    return token_records.record_digests(
        token_records.write_token_records(docs, out, tokenizer_file(), END_ID), out)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("source mixture", mix_sources),
    ("token records", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``, each written to the shared folder and read again."""
    docs, out = read(spark, folder, "documents"), run_folder(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
