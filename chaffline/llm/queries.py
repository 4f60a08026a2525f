"""Predefined jobs that run each operator with standard settings on a full table in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chaffline.llm import (
    byte_bpe,
    embedding_dedup,
    packing,
    quality,
    simhash,
    substrings,
    token_files,
    top_k,
    toxicity,
)
from chaffline.llm.examples import is_held_out
from chaffline.llm.tables import read_table
from chaffline.llm.tokenizing import resolve_tokenizer_path
from chaffline.workspace import new_temp_path

# Tokenizer file and end-of-document token id for each job.
STORAGE_TOKENIZER = "byte_bpe_50k.json"
STORAGE_END_ID = 2
PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 0
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"

# Holdout split for each classifier, as (modulus, remainder) of the document id's checksum.
QUALITY_HELD_OUT = (4, 2)
TOXICITY_HELD_OUT = (3, 1)


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count within its label, its group and a keep flag."""
    return embedding_dedup.group_similar_embeddings(
        read_table(spark, data_dir, "embeddings")
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the compression-based quality classifier and score every document."""
    docs = read_table(spark, data_dir, "documents")
    held_out = is_held_out(*QUALITY_HELD_OUT)
    model = quality.fit_quality_model(
        docs, read_table(spark, data_dir, "labels").where(~held_out)
    )
    predicted = (F.col("score") >= quality.CUTOFF).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the toxicity classifier and score every document.

    ``predicted`` uses the global threshold, while ``flagged`` uses the per-language threshold.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = is_held_out(*TOXICITY_HELD_OUT)
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    scored = toxicity.fit_toxicity_model(docs.where(~held_out), labels).score(docs)
    predicted = (
        (F.col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int").alias("predicted")
    )
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "threshold", "flagged"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings and return word counts and a digest of each remaining text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    kept_text = F.coalesce("kept_text", F.lit(""))
    normalized_text = F.trim(F.regexp_replace(kept_text, r"[ \t-\r]{2,}|[\t-\r]", " "))
    return substrings.remove_repeats(docs).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


SUBSTRING_DEDUP_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^ \t-\r]+') AS words FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts
), windows AS (
    SELECT *, count(*) OVER ahead = 35 AS is_whole, md5(string_agg(word, ' ') OVER ahead) AS passage
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), marked AS (
    SELECT *, is_whole AND count(*) OVER (PARTITION BY passage) > 1 AS is_repeat FROM windows
), covered AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS goes
    FROM marked
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (goes) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM texts LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""


def token_id_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token ids as Simple-8b shards, then read them back and summarize each document."""
    output = output or new_temp_path(spark, "token-files")
    token_files.write_token_files(
        read_table(spark, data_dir, "documents"),
        output,
        resolve_tokenizer_path(STORAGE_TOKENIZER, tokenizer_dir),
        STORAGE_END_ID,
    )
    stored = token_files.read_token_files(spark, output)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token training sequences and return each chunk's position."""
    return packing.pack_documents(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir),
        PACKING_END_ID,
        keep_ids=False,
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded text."""
    ranks_file = resolve_tokenizer_path(MULTILINGUAL_RANKS, tokenizer_dir)
    return byte_bpe.encode_and_decode(
        read_table(spark, data_dir, "documents"), ranks_file
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_top_matches(
    spark: SparkSession,
    data_dir: str,
    k: int = 20,
    query_every: int = 20,
    scale: int = 64,
) -> DataFrame:
    """Return the top ``k`` non-self matches for each ``vec_id`` divisible by ``query_every``."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", top_k.quantize("embedding", scale).alias("vector")
    )
    return top_k.find_top_k_matches(
        vectors.where(F.col("vec_id") % query_every == 0), vectors, k
    )


EXACT_TOP_MATCHES_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 20
"""
