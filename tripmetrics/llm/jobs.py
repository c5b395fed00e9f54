"""Each step over a folder of tables: ``(spark, tables_dir) -> DataFrame``.

Tables: ``documents`` (doc_id, text, lang, source, n_chars), ``benchmark``
(item_id, text), ``labels`` (doc_id, quality, toxic), ``embeddings`` (vec_id,
embedding, label).  Texts are read whole and every row is used; the results
carry ids and short digests instead of texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmetrics.llm import collocations, decontamination, embedding_links, filter_audit, mixing, passage_repeats, personal_data, piece_tokens, secret_scan, sharding, shingle_join, toxicity_votes

SHARDS = 24


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def spans_text(spans: Column, kinds: tuple[str, ...]) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*[F.lit(k) for k in kinds])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and whose."""
    matches = decontamination.benchmark_matches(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    )
    return decontamination.contamination(matches).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated", "n_near",
    )


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds personal data."""
    found = personal_data.personal_data(read_table(spark, tables_dir, "documents"))
    count = lambda n: F.size(F.filter("seeds", lambda s: s["kind"] == n)).cast("long")
    return found.select(
        "doc_id", *[count(n).alias(f"n_{kind}") for n, kind in enumerate(personal_data.KINDS)],
        F.sha2(spans_text(F.col("seeds"), personal_data.KINDS), 256).alias("base_sha256"),
        spans_text(F.col("spans"), personal_data.KINDS).alias("spans"),
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's place when sources are interleaved to their target weights."""
    return mixing.mixed_order(read_table(spark, tables_dir, "documents"), sharding.text_size("text"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shards of near-equal size, copies of a text side by side."""
    text = F.coalesce("text", F.lit(""))
    return sharding.range_shards(
        read_table(spark, tables_dir, "documents"), SHARDS,
        key=F.xxhash64(text), size=sharding.text_size("text"), tie=F.col("doc_id"),
        keep={"doc_id": F.col("doc_id"), "text_crc32": F.crc32(F.encode(text, "UTF-8"))},
    ).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds passwords, keys and other secrets."""
    found = secret_scan.secrets(read_table(spark, tables_dir, "documents"))
    count = lambda n: F.size(F.filter("known", lambda s: s["kind"] == n)).cast("long")
    return found.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(spans_text(F.col("known"), secret_scan.KINDS), 256).alias("base_sha256"),
        spans_text(F.col("spans"), secret_scan.KINDS).alias("spans"),
    )


#: Documents whose CRC-32 leaves this remainder are never learned from.
FOLDS, HELD_OUT = 4, 2
TOXIC = 0.3


def held_out(doc_id: str = "doc_id") -> Column:
    return F.crc32(F.encode(F.coalesce(F.col(doc_id).cast("string"), F.lit("")), "UTF-8")) % FOLDS == HELD_OUT


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic, judged by its nearest labelled examples."""
    docs = read_table(spark, tables_dir, "documents")
    index = toxicity_votes.learn(docs, read_table(spark, tables_dir, "labels").where(~held_out()))
    return toxicity_votes.toxicity_scores(docs, index, ["doc_id"]).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"), "evidence", "terms"
    )


def near_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings."""
    found = embedding_links.near_vectors(read_table(spark, tables_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def near_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return shingle_join.similar_documents(read_table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages that earlier ones hold."""
    found = passage_repeats.without_repeats(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many tokens each document has, which, and what they decode to."""
    encoded = piece_tokens.encoded_documents(read_table(spark, tables_dir, "documents"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def filter_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each quality filter removes, in every order of the filters."""
    return filter_audit.filter_audit(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def common_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words keep together best."""
    return collocations.collocations(read_table(spark, tables_dir, "documents"))
