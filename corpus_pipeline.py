"""From raw documents to packed training sequences, stage by stage.

Each stage takes the rows that the one before kept, and its result is written to
the session's shared folder before the next one starts.  All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.leaks import drop_leaked
from ledgerlens.llm.lines import drop_repeated_lines
from ledgerlens.llm.minhash import near_duplicates
from ledgerlens.llm.packing import pack_documents
from ledgerlens.llm.tables import materialise, read
from ledgerlens.llm.toxicity import fit_corpus, toxicity_score

TOXIC = 0.3  # documents with this score or more are rejected
SIMILAR = 80  # documents that share this percentage of their shingles or more are near-duplicates


def without_toxic_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that the classifier, fitted on the labelled ones, calls toxic."""
    return docs.where(toxicity_score(fit_corpus(spark, sf_dir, docs)) < F.lit(TOXIC))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave repeated runs of lines only where they first stand."""
    return drop_repeated_lines(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate class."""
    kept = near_duplicates(docs, percent=SIMILAR).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns)


def without_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that share a passage with the benchmark."""
    return drop_leaked(docs, read(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise what is left and pack it into sequences of 2048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", without_toxic_documents),
    ("repeated lines", without_repeated_lines),
    ("near-duplicates", without_near_duplicates),
    ("benchmark leaks", without_benchmark_leaks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents of ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
