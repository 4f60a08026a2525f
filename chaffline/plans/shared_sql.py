"""DuckDB SQL fragments shared by the jobs' ``_SQL`` statements."""

from __future__ import annotations

RECORDS_CTE = r"""
records AS (
    SELECT line_id, file_name, line,
           string_split(rtrim(line, chr(9)), chr(9))[-1] AS text,
           contains(line, 'spam')::INT::DOUBLE AS label,
           length(regexp_replace(text, '[\x{10000}-\x{10FFFF}]', '..', 'g'))::INT AS text_length,
           CASE WHEN text_length % 10 < 8 THEN 'train' ELSE 'test' END AS split
    FROM sms_lines WHERE line_no > 1
)"""

MESSAGES_CTE = """
messages AS (SELECT DISTINCT * FROM sms_inbox WHERE text IS NOT NULL)"""

ACTIVE_MODEL_CTE = """
in_service AS (SELECT * FROM spam_models ORDER BY model_id DESC LIMIT 1)"""

# DuckDB lowercases one character at a time, so replace the dotted capital I and final sigma first.
_LOWER_TEXT_SQL = r"""lower(regexp_replace(
    replace(text, 'İ', 'i' || chr(775)), '([\p{Lu}\p{Ll}])Σ([^\p{Lu}\p{Ll}]|$)', '\1ς\2', 'g'))"""


def tokenize_ctes(source: str, key: str) -> str:
    """Build CTEs ``token_lists`` (source rows with ``tokens``) and ``tokens`` (a row per token)."""
    return rf"""
token_lists AS (
    SELECT *, CASE WHEN regexp_full_match(text, '[ \t-\r]+') THEN []::VARCHAR[]
        ELSE string_split(rtrim(regexp_replace({_LOWER_TEXT_SQL}, '[\t-\r]', ' ', 'g'), ' '), ' ')
        END AS tokens
    FROM {source}
),
tokens AS (
    SELECT {key}, len(tokens) AS n_tokens,
           (generate_subscripts(tokens, 1) - 1)::INT AS pos, unnest(tokens) AS word
    FROM token_lists
)"""


def margin_ctes(source: str, key: str, models: str) -> str:
    """Build CTEs for ``margins``: one row per text and model, with ``model_id`` and ``margin``."""
    return f"""{tokenize_ctes(source, key)},
word_weights AS (
    SELECT model_id, word, list_dot_product(vector::DOUBLE[], weights) AS weight
    FROM token_vectors, {models}
),
pushes AS (
    SELECT {key}, model_id, sum(weight) / any_value(n_tokens) AS push
    FROM tokens JOIN word_weights USING (word) GROUP BY ALL
),
margins AS (
    SELECT texts.* EXCLUDE (intercept), intercept + coalesce(push, 0) AS margin
    FROM (SELECT {source}.*, model_id, intercept FROM {source}, {models}) texts
    LEFT JOIN pushes USING ({key}, model_id)
)"""


def auc_ctes(source: str, keys: str, score: str) -> str:
    """Build the ``aucs`` CTE: ROC AUC per group, computed from the rank sum of its spam rows."""
    return f"""
aucs AS (
    SELECT {keys}, count(*) FILTER (label = 1) AS n_pos, count(*) FILTER (label = 0) AS n_neg,
           (sum(mid_rank * label) - n_pos * (n_pos + 1) / 2) / nullif(n_pos * n_neg, 0) AS auc
    FROM (
        SELECT *, rank() OVER (PARTITION BY {keys} ORDER BY {score})
                  + (count(*) OVER (PARTITION BY {keys}, {score}) - 1) / 2 AS mid_rank
        FROM {source}
    )
    GROUP BY {keys}
)"""


INBOX_MARGINS_CTES = f"{MESSAGES_CTE},{ACTIVE_MODEL_CTE},{margin_ctes('messages', 'message_id', 'in_service')}"
