"""Text analysis: tokens, vocabularies, context pairs, document vectors and word similarity.

Jobs that need word vectors read them from ``model_dir``, which defaults to ``data_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chaffline.functions.labels import TRAIN
from chaffline.functions.text import tokenize
from chaffline.functions.times import truncate_to_day
from chaffline.operators import neighbours, sketches, vocabulary
from chaffline.operators.corpus import filter_by_split
from chaffline.operators.embedding import mean_vectors
from chaffline.operators.reports import deduplicate_messages, filter_messages_with_text
from chaffline.operators.skip_gram import SkipGram
from chaffline.plans.corpus import read_records
from chaffline.plans.shared_sql import MESSAGES_CTE, RECORDS_CTE, tokenize_ctes
from chaffline.sources.models import load_vectors, resolve_model_folder
from chaffline.sources.tables import VECTOR_DIM, read_table


def tokenize_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize inbox messages as the classifier does, with one row per token, indexed from 0."""
    messages_df = deduplicate_messages(read_table(spark, data_dir, "sms_inbox"))
    return messages_df.select(
        "message_id", F.posexplode(tokenize("text")).alias("pos", "token")
    )


TOKENIZE_MESSAGES_SQL = f"""
WITH {MESSAGES_CTE}, {tokenize_ctes("messages", "message_id")}
SELECT message_id, pos, word AS token FROM tokens
"""


def training_vocabulary(
    spark: SparkSession, data_dir: str, min_count: int = SkipGram.min_count
) -> DataFrame:
    """Count and index the training tokens that meet ``min_count`` and so get a word vector."""
    return vocabulary.build_vocabulary(
        filter_by_split(read_records(spark, data_dir), TRAIN), min_count
    )


TRAINING_VOCABULARY_SQL = f"""
WITH {RECORDS_CTE}, {tokenize_ctes("records WHERE split = 'train'", "line_id")}
SELECT word, count(*) AS n_occurrences, count(DISTINCT line_id) AS n_records,
       row_number() OVER (ORDER BY n_occurrences DESC, word) - 1 AS word_index
FROM tokens GROUP BY word HAVING n_occurrences >= 5
"""


def context_pair_counts(
    spark: SparkSession,
    data_dir: str,
    window: int = SkipGram.window,
    min_count: int = SkipGram.min_count,
) -> DataFrame:
    """Count the skip-gram context pairs used to train word vectors, as chord diagram edges."""
    return vocabulary.context_pairs(read_records(spark, data_dir), window, min_count)


CONTEXT_PAIR_COUNTS_SQL = f"""
WITH {RECORDS_CTE}, {tokenize_ctes("records", "line_id, label")}
SELECT a.word AS source, b.word AS target, count(*) AS n_occurrences, avg(a.label) AS spam_share
FROM tokens a JOIN tokens b ON a.line_id = b.line_id AND b.pos - a.pos BETWEEN 1 AND 5
WHERE a.word <> '' AND b.word <> ''
GROUP BY ALL HAVING n_occurrences >= 5
"""


def chart_spam_word_cloud(
    spark: SparkSession, data_dir: str, n: int = 100
) -> DataFrame:
    """Return word cloud data: the top tokens by spam document frequency, coloured by spam share."""
    top_words_df = vocabulary.top_spam_words(read_records(spark, data_dir), n)
    return top_words_df.withColumnsRenamed({"n_spam": "size", "spam_share": "color"})


CHART_SPAM_WORD_CLOUD_SQL = f"""
WITH {RECORDS_CTE}, {tokenize_ctes("records", "line_id, label")}
SELECT word, count(DISTINCT line_id) FILTER (label = 1) AS size,
       size / count(DISTINCT line_id) AS color,
       row_number() OVER (ORDER BY size DESC, word)::INT AS position
FROM tokens WHERE word <> '' GROUP BY word HAVING size > 0 QUALIFY position <= 100
"""


def document_vectors(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Average the stored word vectors for each record, returning one row per vector position."""
    sentences_df = read_records(spark, data_dir).select(
        "line_id", tokenize("text").alias("tokens")
    )
    features_df = mean_vectors(
        sentences_df, load_vectors(spark, model_dir or data_dir, VECTOR_DIM)
    )
    return features_df.select(
        "line_id", F.posexplode_outer("features").alias("pos", "value")
    )


DOCUMENT_VECTORS_SQL = f"""
WITH {RECORDS_CTE}, {tokenize_ctes("records", "line_id")},
entries AS (
    SELECT word, generate_subscripts(vector, 1) - 1 AS pos, unnest(vector)::DOUBLE AS value
    FROM token_vectors
),
means AS (
    SELECT line_id, entries.pos, sum(value) / any_value(n_tokens) AS value
    FROM tokens JOIN entries USING (word) GROUP BY ALL
)
SELECT line_id, pos::INT AS pos, coalesce(value, 0) AS value
FROM (SELECT line_id, unnest(range(50)) AS pos FROM records) LEFT JOIN means USING (line_id, pos)
"""


def model_features(spark: SparkSession, data_dir: str, model_dir: str) -> DataFrame:
    """Return a saved model's word and document vectors, with one row per vector position."""
    model_dir = resolve_model_folder(spark, model_dir)
    exploded_vector = F.posexplode(F.col("vector").cast("array<double>")).alias(
        "pos", "value"
    )
    word_vectors_df = read_table(spark, model_dir, "token_vectors").select(
        "word", exploded_vector
    )
    document_vectors_df = document_vectors(spark, data_dir, model_dir)
    combined_df = document_vectors_df.unionByName(
        word_vectors_df, allowMissingColumns=True
    )
    return combined_df.select("line_id", "word", "pos", "value")


def vocabulary_coverage_by_day(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Count out-of-vocabulary inbox tokens per day. An increase signals a need to retrain."""
    messages_df = _read_dated_messages(spark, data_dir)
    vectors = load_vectors(spark, model_dir or data_dir)
    return vocabulary.vocabulary_coverage(messages_df, vectors, "message_id", ["day"])


VOCABULARY_COVERAGE_BY_DAY_SQL = f"""
WITH {MESSAGES_CTE}, {tokenize_ctes("messages", "message_id")}
SELECT received_at::DATE AS day, count(DISTINCT message_id) AS n_messages, count(word) AS n_tokens,
       count(word) FILTER (vector IS NULL) AS n_unknown,
       count(DISTINCT word) FILTER (vector IS NULL) AS n_unknown_words,
       n_messages - count(DISTINCT message_id) FILTER (vector IS NOT NULL) AS n_blind
FROM messages LEFT JOIN tokens USING (message_id) LEFT JOIN token_vectors USING (word)
GROUP BY day
"""


def approx_vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct inbox tokens, to size a word vector model."""
    return sketches.vocabulary_growth(_read_dated_messages(spark, data_dir))


def approx_frequent_tokens(
    spark: SparkSession, data_dir: str, share: float = 0.001
) -> DataFrame:
    """Find the most frequent inbox tokens, including redeliveries, without counting rare ones."""
    return sketches.frequent_tokens(read_table(spark, data_dir, "sms_inbox"), share)


def nearest_word_neighbours(
    spark: SparkSession, data_dir: str, model_dir: str | None = None, k: int = 5
) -> DataFrame:
    """Find each word's ``k`` nearest neighbours by cosine similarity, to inspect the vectors."""
    return neighbours.nearest_words(
        _read_token_vectors(spark, model_dir or data_dir), k
    )


WORD_NEIGHBOURS_SQL = """
WITH words AS (
    SELECT word, vector::DOUBLE[50] AS vector FROM token_vectors
    WHERE list_max(vector) <> 0 OR list_min(vector) <> 0
),
pairs AS (
    SELECT a.word, b.word AS neighbour, array_cosine_similarity(a.vector, b.vector) AS cosine
    FROM words a JOIN words b ON a.word <> b.word
)
SELECT word,
       row_number() OVER (PARTITION BY word ORDER BY round(cosine, 9) DESC, neighbour)::INT
       AS position, neighbour, cosine
FROM pairs QUALIFY position <= 5
"""


def approx_nearest_word_neighbours(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    k: int = 5,
    recall: float = 0.97,
) -> DataFrame:
    """Approximate :func:`nearest_word_neighbours` for large vocabularies, trading recall for speed."""
    return neighbours.approx_nearest_words(
        _read_token_vectors(spark, model_dir or data_dir), k, recall
    )


def _read_token_vectors(spark: SparkSession, model_dir: str) -> DataFrame:
    return read_table(spark, resolve_model_folder(spark, model_dir), "token_vectors")


def _read_dated_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    messages_df = filter_messages_with_text(read_table(spark, data_dir, "sms_inbox"))
    return messages_df.select(
        "message_id", truncate_to_day("received_at").alias("day"), "text"
    )
