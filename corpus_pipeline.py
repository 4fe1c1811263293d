"""From raw documents to packed training sequences, in five stages.

Toxic documents go, one document of each group of near duplicates stays,
documents that hold benchmark passages go, secrets are blanked out, and the
rest is tokenized and packed. Every stage takes the whole table its
predecessor wrote; all but the last return the columns of ``documents``.

Every row is judged by itself, also where ids are missing or repeated. An empty
table stays empty. Further columns may have any names and stay as they are.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.common import read_corpus, stored, whole_rows, with_row_keys
from reelrank.llm.contamination import contaminated_documents
from reelrank.llm.near_texts import near_text_groups
from reelrank.llm.packing import RANKS, pack, token_pieces
from reelrank.llm.secret_scan import redacted, secret_spans
from reelrank.llm.toxicity import learn_examples, without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without the documents whose nearest labelled examples are mostly toxic."""
    return without_toxic(docs, learn_examples(docs, read_corpus(spark, sf_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Only one row of each group of near duplicates: the one with the smallest id, rows without an id last."""
    rows = with_row_keys(docs)
    groups = near_text_groups(rows.select("row", "doc.text"), id_column="row").select(F.col("doc_id").alias("row"), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    ids = rows.select("row", "doc.doc_id")
    first = ids.join(groups, "row").groupBy("component_id").agg(F.min(order).getField("row").alias("row"))
    return rows.join(first, "row", "left_semi").select("doc.*")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without the documents that hold ten consecutive words of a benchmark item."""
    rows = with_row_keys(docs)
    found = contaminated_documents(rows.select(F.col("row").alias("doc_id"), "doc.text"), read_corpus(spark, sf_dir, "benchmark"))
    gone = found.where("contaminated").select(F.col("doc_id").alias("row"))
    return rows.join(gone, "row", "left_anti").select("doc.*")


def blank_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with every secret in their texts replaced by a mark."""
    found = secret_spans(docs).where(F.size("spans") > 0).dropDuplicates(["doc_id", "text_hash"])
    same = F.col("doc.doc_id").eqNullSafe(F.col("doc_id")) & (F.xxhash64("doc.text") == F.col("text_hash"))
    rows = docs.select(whole_rows(docs).alias("doc")).join(found, same, "left")
    text = redacted(F.col("doc.text"), F.col("spans"))
    blanked = {"text": text, "n_chars": F.length(text)}
    return rows.select(
        *[
            F.when(F.col("spans").isNull(), F.col(f"doc.`{f.name}`")).otherwise(blanked[f.name].cast(f.dataType)).alias(f.name)
            if f.name in blanked
            else F.col(f"doc.`{f.name}`")
            for f in docs.schema
        ]
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 tokens."""
    return pack(token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANKS)))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_passages", drop_benchmark_passages),
    ("secrets", blank_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each stage's result written and read again as the next one's input."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
