"""Corpus preparation over the tables of a data folder, each a function ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import chat, decontamination, fill_in_middle, html, jaccard, packing, pii, token_files, toxicity, vector_codes, vectors, warc
from fleetlens.workspace import new_run_dir, stored


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the size of its set of 5-word shingles and its component of near duplicates (Jaccard 0.8)."""
    return jaccard.similarity_components(spark, _table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents cut into pieces and packed into training sequences of 2,048 tokens."""
    pieces = packing.pack_sequences(_table(spark, data_dir, "documents"), os.environ["TOKENIZER_DIR"])
    return pieces.select("doc_id", "start", "length", F.crc32("token_bytes").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document. Labels with a hash of the id divisible by five are held out to measure it."""
    docs, held_out = _table(spark, data_dir, "documents"), F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.train(spark, docs, _table(spark, data_dir, "labels").where(~held_out))
    scores = toxicity.score_texts(spark, docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of e-mail and IP addresses, payment cards, phone and account numbers in every document."""
    found = pii.find_personal_data(_table(spark, data_dir, "documents"))
    base = [kind.name for kind in pii.KINDS if kind.base]
    joined = lambda spans: f"array_join(transform({spans}, s -> concat(s.kind, ':', s.start, ':', s.end)), ',')"
    only = ", ".join(f"'{name}'" for name in base)
    return found.select(
        "doc_id",
        *[F.expr(f"cast(size(filter(spans, s -> s.kind = '{name}')) AS bigint)").alias(f"n_{name}") for name in base],
        F.sha2(F.expr(joined(f"filter(spans, s -> s.kind IN ({only}))")).cast("binary"), 256).alias("base_sha256"),
        F.expr(joined("spans")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that occur in documents, with their edits and places."""
    return decontamination.benchmark_passages(spark, _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html.extract_main_text(_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes every web page to a fresh WARC archive and returns what reading it back gives, payloads restored."""
    path = f"{new_run_dir(spark, 'page-archive')}/warc"
    warc.write_archive(_table(spark, data_dir, "pages"), path)
    records = warc.restore(warc.read_archive(spark, path), F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha2("payload", 256).alias("payload_digest"))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, by the inner product of components in 256ths."""
    scaled = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.when(F.isnan(x) | (F.abs(x) == float("inf")), x).otherwise(F.floor(256 * x).cast("double")))
    vectors_ = _table(spark, data_dir, "embeddings").select("vec_id", scaled.alias("vector"))
    return vectors.exact_neighbours(spark, vectors_, F.col("vec_id") % 50 == 0).withColumn("score", F.col("score").cast("long"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Digests of conversations as read back from their formatted texts, and of the text under their loss masks."""
    joined = lambda parts: F.array_join(parts, "")
    formatted = chat.format_conversations(conversations).select(
        "conv_id", joined(F.transform("segments", lambda s: s["text"])).alias("formatted"),
        joined(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: chat.unescape(s["text"]))).alias("learned"),
    )
    turns = formatted.withColumn("turns", chat.read_turns(F.col("formatted")))
    return turns.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(joined(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"),
    )


def token_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the token ids of every document to a fresh compressed archive and returns what reading it back gives."""
    path = f"{new_run_dir(spark, 'token-archive')}/tokens"
    token_files.write_token_files(spark, _table(spark, data_dir, "documents"), path, os.environ["TOKENIZER_DIR"], end_id=2)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("token_bytes").alias("ids_crc32"))


def infilling_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document rearranged for learning to fill in middles, with digests of the output and of the text read back from it."""
    found = fill_in_middle.fill_in_middle(_table(spark, data_dir, "documents"))
    restored = fill_in_middle.restored_text(F.col("output"), F.col("form"))
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))


#: With more labels than this, rows meet their label's sum by a shuffle instead of a broadcast.
BROADCAST_LABELS = 100_000


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector as four bytes by learned codebooks, with its error and the errors' sum over its label."""
    rows = _table(spark, data_dir, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("vector"), "label")
    books = vector_codes.learn_codebooks(rows)
    codes = stored(spark, vector_codes.encode_vectors(rows, books), "vector-codes")
    sums = stored(spark, codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error")), "label-errors")
    few = sums.count() <= BROADCAST_LABELS
    digest = hashlib.sha256(",".join(map(str, books.components() if books else [])).encode()).hexdigest()
    return codes.join(F.broadcast(sums) if few else sums, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
