"""From raw documents to packed training sequences, stage by stage.

Every stage takes (spark, docs, folder): what the stage before kept, and the
folder of the input tables.  All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orrery.llm.common import saved, table
from orrery.llm.packing import pack_documents
from orrery.llm.passages import remove_repeated_passages
from orrery.llm.secrets import mask_secrets
from orrery.llm.simhash import near_duplicates
from orrery.llm.tokens import tokenizer_file
from orrery.llm.toxicity import fit_lexicon, held_out, without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the toxicity lexicon rejects."""
    lexicon = fit_lexicon(docs, table(spark, folder, "labels").filter(~held_out()))
    return without_toxic(docs, lexicon)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group, and those without an id.

    Rows are told apart by id and text.  An id that comes with several texts keeps each text that
    is chosen in its own group; rows with equal id and text become one.
    """
    rows = docs.filter("doc_id IS NOT NULL").withColumn("-row_key", F.xxhash64("doc_id", "text"))
    groups = near_duplicates(rows.select(F.col("-row_key").alias("doc_id"), "text")).select(
        F.col("doc_id").alias("-row_key"), "component_id").distinct()
    first = (rows.select("-row_key", "doc_id").join(groups, "-row_key").groupBy("component_id")
             .agg(F.min_by("-row_key", F.struct("doc_id", "-row_key")).alias("-row_key")).select("-row_key"))
    kept = rows.join(first, "-row_key").dropDuplicates(["-row_key"]).select(docs.columns)
    return kept.union(docs.filter("doc_id IS NULL"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document holds too; the rest of the text keeps its layout."""
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    # Further columns travel as one, so their names may be any.
    rows = docs.select("doc_id", "text", F.struct(F.lit(0).alias("-"), *others).alias("others"))
    cleaned = remove_repeated_passages(rows, more=("others",), layout=True)
    return cleaned.select("doc_id", F.col("kept").alias("text"), F.length("kept").cast("long").alias("n_chars"),
                          *(F.col("others")[c].alias(c) for c in others)).select(docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets by a mask."""
    return mask_secrets(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents in sequences of 2048."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the whole ``documents`` table; each starts from the stored result before it."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), f"stage-{name}")
    return docs
