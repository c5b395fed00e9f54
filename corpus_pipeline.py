"""Prepare a text corpus for training: filter, deduplicate, decontaminate, mix, shard.

Every stage takes ``(spark, docs, tables_dir)`` and returns a table, which is
written before the next stage reads it, so a lost executor or a restart costs
one stage at most.  All stages but the last keep the columns of ``documents``,
whatever further ones it has.  NULL and empty texts are scored, mixed and sharded like
others, but are no copies and hold no benchmark text; repeated rows stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmetrics.llm import decontamination, jobs, mixing, sharding, shingle_join, toxicity_votes
from tripmetrics.llm.storage import stored


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    return docs.join(ids.select(F.col("doc_id")), "doc_id", "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose nearest labelled examples are not toxic."""
    labels = jobs.read_table(spark, tables_dir, "labels").where(~jobs.held_out())
    index = toxicity_votes.learn(docs, labels)
    # Numbered, so that no column of the documents is mistaken for a score.
    numbered = [f"column{i}" for i in range(len(docs.columns))]
    rows = docs.select(*[F.col(f"`{c}`").alias(n) for c, n in zip(docs.columns, numbered, strict=True)], "text")
    return toxicity_votes.toxicity_scores(rows, index, numbered).where(F.col("score") < jobs.TOXIC).select(numbered).toDF(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of each group of near copies."""
    return _without(docs, shingle_join.similar_documents(docs).where("doc_id != component_id"))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that do not hold benchmark text to a notable part."""
    matches = decontamination.benchmark_matches(docs, jobs.read_table(spark, tables_dir, "benchmark"))
    return _without(docs, decontamination.contamination(matches).where("contaminated"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, in an order that keeps to the sources' target weights."""
    order = mixing.mixed_order(docs, sharding.text_size("text")).groupBy("doc_id").agg(F.min(F.struct("place", "within")).alias("at"))
    whole = docs.select(F.struct("*").alias("document"))
    return whole.join(order, F.col("document.doc_id").eqNullSafe(F.col("doc_id"))).orderBy("at", "doc_id").select("document.*")


def stored_order() -> Column:
    """A row's place in a written table: its file's number, then its row in it."""
    part = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1)
    return F.coalesce(part.try_cast("long"), F.lit(0)) * (1 << 40) + F.col("_metadata.row_index")


def cut_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each document goes: shards of near-equal size that keep the mixed order."""
    return sharding.range_shards(
        docs, jobs.SHARDS, key=stored_order(), size=sharding.text_size("text"), tie=F.col("doc_id"), keep={"doc_id": F.col("doc_id")}
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_text),
    ("source mix", mix_sources),
    ("shards", cut_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``tables_dir``."""
    docs = jobs.read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
