"""Ready-made jobs over a folder of corpus tables, one Parquet table per name.

Each function takes (spark, folder) and applies one operator, with the settings
used in production, to its whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pallium.config import run_folder
from pallium.llm import language_id, lm_scoring, secret_scan, toxicity
from pallium.llm.decontamination import contamination
from pallium.llm.jaccard_join import near_copies
from pallium.llm.line_dedup import LineIndex
from pallium.llm.minhash_dedup import near_duplicates
from pallium.llm.mixing import mixture
from pallium.llm.tables import id_fold, read, written
from pallium.llm.token_records import record_digests, write_token_records
from pallium.llm.vector_search import nearest, scaled_to_integers

#: Ends each document in the encoded corpus.
END_ID = 1


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Drop every line that at least 10 documents share; per document, what is left."""
    docs = read(spark, folder, "documents")
    index = LineIndex.empty(spark, min_docs=10, min_chars=1).add(docs)
    return index.clean(docs).select(F.col("id").alias("doc_id"), "n_lines", "n_dropped",
                                    F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Mix the sources 5 : 2 : 1 to 150 % of the corpus; per document, the words taken."""
    return mixture(read(spark, folder, "documents"))


def token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Encode the corpus into record files and read them back; per document, a digest of its ids."""
    out = run_folder(spark, "token-records")
    index = write_token_records(read(spark, folder, "documents"), out, tokenizer_file(), END_ID)
    return record_digests(index, out)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Find benchmark items in the corpus; per document, the words they cover."""
    found = contamination(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        "contaminated")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score the corpus for toxicity, learned from the labelled documents outside the held-out fold."""
    docs = read(spark, folder, "documents")
    held_out = id_fold(F.col("doc_id"), 5) == 0
    model = toxicity.train(docs, read(spark, folder, "labels").where(~held_out))
    return toxicity.scored(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify the language of every document, learned from those outside the held-out fold."""
    docs = read(spark, folder, "documents")
    held_out = id_fold(F.col("doc_id"), 3) == 1
    model = language_id.train(docs.where(~held_out))
    return language_id.identified(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 nearest vectors of every 50th one, by inner product of components in 256ths."""
    vectors = scaled_to_integers(read(spark, folder, "embeddings").select("vec_id", "embedding"), "embedding")
    return nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5, vector="embedding")


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share 75 % of their 5-word shingles."""
    return near_copies(read(spark, folder, "documents"), words=5, percent=75)


def sketched_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share 80 % of their 4-word shingles, found by small sketches; one of each group is kept."""
    return near_duplicates(read(spark, folder, "documents"), words=4, percent=80)


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every candidate secret in the corpus, learned from the findings in four fifths of it.

    Findings are labelled by their exact format, since no table lists judged ones.
    """
    docs = read(spark, folder, "documents")
    found = written(secret_scan.candidates(docs, secret_scan.dictionary(docs)), "secret-candidates")
    forest = secret_scan.train(secret_scan.labelled(found.where(id_fold(F.col("doc_id"), 5) != 0)))
    return secret_scan.judged(found, forest)


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document by a language model trained on the same corpus."""
    docs = read(spark, folder, "documents")
    return lm_scoring.pseudo_likelihoods(docs, lm_scoring.train(docs))
