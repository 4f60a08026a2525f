"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the table directory, from which
the classifiers read ``labels``. All stages except the last return only the ``documents`` columns.
Each stage documents how it handles edge cases; empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chaffline.llm import packing, quality, queries, simhash, substrings, toxicity
from chaffline.llm.examples import is_held_out
from chaffline.llm.tables import read_table
from chaffline.llm.tokenizing import resolve_tokenizer_path
from chaffline.sources import folders
from chaffline.workspace import new_temp_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the compression classifier. Null text is scored as empty.

    If the training data does not contain both classes, no rows are dropped.
    """
    train_labels_df = read_table(spark, sf_dir, "labels").where(
        ~is_held_out(*queries.QUALITY_HELD_OUT)
    )
    model = quality.fit_quality_model(docs, train_labels_df)
    if model.knows_both_classes:
        docs = model.score(docs).where(F.col("score") >= quality.CUTOFF)
    return docs.select(COLUMNS)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents at or above their language's toxicity threshold. Null text is scored as empty.

    If the training data does not contain both classes, no rows are dropped.
    """
    train_labels_df = read_table(spark, sf_dir, "labels").where(
        ~is_held_out(*queries.TOXICITY_HELD_OUT)
    )
    model = toxicity.fit_toxicity_model(docs, train_labels_df)
    if model.knows_both_classes:
        docs = model.score(docs).where(~F.col("flagged"))
    return docs.select(COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate to one row per SimHash cluster. Null and blank texts form a single cluster."""
    return simhash.drop_near_duplicates(docs.select(COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every passage that occurs more than once, and drop documents left with no words.

    Rows with nothing removed, including those with null text, pass through unchanged.
    """
    deduped_df = substrings.remove_repeats(docs.select(COLUMNS))
    is_unchanged = F.col("n_removed") == 0
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("kept_text"))
    return (
        deduped_df.where(is_unchanged | (F.col("n_removed") < F.col("n_words")))
        .withColumns({"text": F.col("kept_text"), "n_chars": n_chars})
        .select(COLUMNS)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's chunks with their token IDs and training sequence positions."""
    tokenizer_file = resolve_tokenizer_path(queries.PACKING_TOKENIZER)
    return packing.pack_documents(docs, tokenizer_file, queries.PACKING_END_ID)


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the final stage's output.

    Each stage is written as Parquet to ``<output_dir>/<name>`` and read back by the next. Rerunning
    with the same ``output_dir`` resumes an interrupted run after its last completed stage.
    """
    output_dir = output_dir or new_temp_path(spark, "prepared-corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{output_dir}/{name}"
        folders.write_if_absent(
            spark, path, lambda dest: stage(spark, docs, sf_dir).write.parquet(dest)
        )
        docs = spark.read.parquet(path)
    return docs
