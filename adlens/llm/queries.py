"""Entry points of the corpus operators: functions of ``(spark, data_dir)`` over the tables in a folder.

Where a result carries digests or checksums instead of texts, they are taken from the operator's output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm import chat, decontaminate, divergence, language_model, packing, periodic, quality, repeats, secret_scan, sharding, simhash, token_counts, vector_search
from adlens.llm.shared import sized, stored

# Share of labelled documents that quality models never see: one in five, by checksum of the id.
HELD_OUT = "crc32(cast(doc_id as string)) % 5 = 0"
GOOD_FROM = 0.3


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations and read turns and trained text back from the result: one row of digests each."""
    formatted = chat.format_chat(chat.canonical_turns(conversations))
    back = formatted.select("conv_id", "formatted", chat.read_turns(F.col("formatted")).alias("turns"), chat.masked_text(F.col("segments")).alias("loss"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint and group of near copies."""
    return simhash.near_duplicate_groups(_table(spark, data_dir, "documents"))


def section_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each document's title line and body, as a model sees them in the whole document."""
    docs = _table(spark, data_dir, "documents")
    return token_counts.section_tokens(docs.select("doc_id", "text", token_counts.title_and_body(F.col("text")).alias("sections")))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's words that repeat benchmark windows, and the items they come from."""
    found = decontaminate.contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The places of credentials in each document, by known form and by randomness."""
    docs = _table(spark, data_dir, "documents")
    found = secret_scan.find_secrets(docs, secret_scan.fit_randomness(secret_scan.labelled_strings(docs)))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    known = F.filter("spans", lambda s: s["rank"] < len(secret_scan.FORMS))
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(known), 256).alias("base_sha256"), listed("spans").alias("spans")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 vectors with the largest inner product for every twentieth vector, on components in 64ths."""
    rows = _table(spark, data_dir, "embeddings").select("vec_id", F.transform("embedding", lambda x: x.cast("double")).alias("x"))
    odd = F.exists("x", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vectors = rows.filter(F.col("x").isNotNull() & ~odd).select("vec_id", F.transform("x", lambda x: F.floor(x * 64)).alias("vector"))
    return vector_search.top_k(vectors, vectors.filter("vec_id % 20 = 0"))


def quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """The quality model learnt from the labelled documents that are not held out."""
    labels = _table(spark, data_dir, "labels").filter(f"not ({HELD_OUT})").select("doc_id", F.col("quality").alias("good"))
    return quality.fit_quality(_table(spark, data_dir, "documents").select("doc_id", "text").join(sized(stored(labels)), "doc_id"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality score, whether it was held out from learning, and the verdict."""
    scored = quality.score_quality(_table(spark, data_dir, "documents"), quality_model(spark, data_dir))
    return scored.select("doc_id", F.expr(HELD_OUT).alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pieces of all documents in token sequences of fixed length that keep the mix of sources."""
    packed = packing.pack_documents(_table(spark, data_dir, "documents"))
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's shard and place after a full shuffle, with shards of equal row counts."""
    text = F.coalesce("text", F.lit(""))
    return sharding.shuffled_shards(_table(spark, data_dir, "documents")).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of each document once passages of earlier documents are removed."""
    kept = repeats.without_repeats(_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Each document's periodic runs: their number, the longest one, and digests of all runs and of the text without repetition."""
    found = periodic.periodic_runs(docs)
    # The longest run; of equally long ones the first, then the one with the smallest period.
    best = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *(r[k].cast("string") for k in ("start", "length", "period"))), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        (-F.col("best.start")).alias("start"), F.col("best.length").alias("length"), (-F.col("best.period")).alias("period"),
        F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"),
    )


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language lie apart, and the terms that set each of them apart."""
    return divergence.audit_sources(_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable each document is to a language model learnt from six documents in seven, next to single-word frequencies."""
    learn = F.expr("crc32(cast(doc_id as string)) % 7 != 2")
    scored = language_model.score_texts(_table(spark, data_dir, "documents"), learn)
    return scored.select("doc_id", (~F.col("learnt")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
