"""From raw documents to packed training sequences.

``STAGES`` run in order. Each takes the session, the documents that are left and the folder of
the tables, and returns the documents to go on with; the last returns the packed pieces:

1. drop texts of poor quality, by a classifier trained on the folder's labels;
2. drop texts that break the repetition rules or whose perplexity is far off their language's;
3. keep one document, the one with the smallest id, of each class of near duplicates;
4. replace credentials in the texts by a mark;
5. tokenise the texts and pack them into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchcast.llm import credentials, near_duplicates, packing, perplexity, quality
from pitchcast.llm.tables import DOCUMENTS, read_table
from pitchcast.session import run_dir


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    weights = quality.fit_from_labels(docs, read_table(spark, folder, quality.LABELS))
    return docs.where(quality.score(spark, weights, F.col("text")) >= quality.KEEP_SCORE)


def keep_regular_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    kept = perplexity.judge(docs).where("kept").select(
        F.col("doc_id").alias("_doc"), F.col("text_hash").alias("_hash"))
    return docs.join(kept, docs["doc_id"].eqNullSafe(F.col("_doc"))
                     & (F.xxhash64(docs["text"]) == F.col("_hash")), "left_semi")


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return near_duplicates.one_of_each_class(docs)


def hide_credentials(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return credentials.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return packing.pack_texts(docs)


STAGES = [
    ("quality", keep_good_texts),
    ("rules", keep_regular_texts),
    ("near duplicates", keep_one_of_each_class),
    ("credentials", hide_credentials),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents. Each result is stored and read again, so a stage
    starts from plain rows and a lost executor never repeats an earlier one."""
    docs, path = read_table(spark, folder, DOCUMENTS), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
