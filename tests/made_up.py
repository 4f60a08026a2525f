"""Small test tables. All messages, reports, scores and cars here are synthetic."""

from __future__ import annotations

import datetime as dt
import math
import random
from pathlib import Path

from pyspark.sql import SparkSession

from chaffline.sources.tables import SCHEMAS, VECTOR_DIM, create_local_df, table_path

# The test session's time zone has a one-hour DST gap starting two hours after this.
START = dt.datetime(2025, 3, 9)

SPAM_WORDS = "win prize cash claim free urgent offer bonus voucher jackpot".split()
HAM_WORDS = "lunch home train later meeting dinner garden tomorrow thanks mum".split()
COMMON_WORDS = "you the to a now".split()

# These two characters sort in opposite orders by code point and by UTF-16 code unit.
NON_ASCII_CHARS = ("\uff21", "\U0001f600")

EDGE_CASE_TEXTS = [
    "",
    " ",
    " \x0b\x0c ",
    " Hi,  YOU! ",
    "WIN\x0bprize\x0cCASH",
    "win\xa0prize",
    "thanks\U0001f600",
    "İstanbul ΟΔΟΣ",
    "one\u2028line",
    '"open quote, comma',
    "\U0001f600 \uff21 " * 6,
    "win prize " * 1200,
]

EDGE_CASE_LINES = [
    "",
    "\t",
    "ham\t",
    "spam\t\t",
    "no tabs",
    "ham\tthat was spam",
    "SPAM\twin cash",
    " ham\tpadded class",
    "\tno class",
    "spam\tpart one\tpart two!",
    "ham\t\tdoubled tab",
    "kind\tbody",
]


def write_tables(spark: SparkSession, folder: Path, **tables: list[tuple]) -> str:
    """Write each table as up to three Parquet files using its declared schema."""
    for name, rows in tables.items():
        df = create_local_df(spark, rows, SCHEMAS[name])
        df.coalesce(3).write.parquet(table_path(str(folder), name))
    return str(folder)


def hours_after_start(hours: float) -> dt.datetime:
    """Return the timestamp ``hours`` hours after ``START``."""
    return START + dt.timedelta(hours=hours)


def make_message(rng: random.Random, is_spam: bool) -> str:
    """Generate a message drawn mostly from the vocabulary of its class."""
    class_words, other_words = (
        (SPAM_WORDS, HAM_WORDS) if is_spam else (HAM_WORDS, SPAM_WORDS)
    )
    return " ".join(
        rng.choices(
            class_words * 6 + other_words + COMMON_WORDS * 3, k=rng.randint(3, 14)
        )
    )


def make_labelled_lines(count: int, seed: int = 1) -> list[str]:
    """Generate well-formed labelled lines, about a third of them spam."""
    rng = random.Random(seed)
    labels = rng.choices(["spam", "ham", "ham"], k=count)
    return [f"{label}\t{make_message(rng, label == 'spam')}" for label in labels]


def make_line_rows(files: dict[str, list[str]]) -> list[tuple]:
    """Build ``sms_lines`` rows from a mapping of file name to lines."""
    lines = [
        (name, *line)
        for name, content in files.items()
        for line in enumerate(content, 1)
    ]
    return [(2**40 + i, *line) for i, line in enumerate(lines)]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate rows for every table, covering all the edge cases the jobs must handle."""
    rng = random.Random(7)

    def random_vector() -> list[float]:
        return [rng.gauss(0, 1) for _ in range(VECTOR_DIM)]

    words = [*SPAM_WORDS, *HAM_WORDS, "you", "", "hi,", "i̇stanbul", "οδος"]
    duplicate_vector = random_vector()
    malformed_vectors = [None, [], random_vector() + [1.0], random_vector()[1:]]
    malformed_vectors += [
        [invalid, *random_vector()[1:]]
        for invalid in (None, math.nan, math.inf, -math.inf)
    ]
    extreme_vectors = [[value] * VECTOR_DIM for value in (0.0, 1e30, -1e30)]
    inbox_rows = _make_inbox_rows(rng)
    return {
        "sms_lines": make_line_rows(
            {
                "big.csv": [
                    "kind\tbody",
                    *make_labelled_lines(300),
                    *["spam\twin a prize"] * 150,
                ],
                "odd one+%.csv": [
                    "",
                    *EDGE_CASE_LINES,
                    *(f"ham\t{text}" for text in EDGE_CASE_TEXTS),
                ],
                "_headless.gz": make_labelled_lines(5),
                "header only.csv": ["\ufeffkind\tbody"],
            }
        ),
        "sms_inbox": inbox_rows,
        "sms_reports": _make_report_rows(rng, inbox_rows),
        "gateways": [
            (0, "East"),
            (1, "east"),
            (2, None),
            (3, "East"),
            (-1, ""),
            (2**40, "Idle"),
        ],
        "token_vectors": [(word, random_vector()) for word in words]
        + [(word, duplicate_vector) for word in ("twin", *NON_ASCII_CHARS)]
        + [("zero", [0.0] * VECTOR_DIM)],
        "spam_models": [
            (model_id, rng.gauss(0, 1), random_vector()) for model_id in (-3, 2**35, 4)
        ],
        "feature_rows": [
            (row_id, *row)
            for row_id, row in enumerate(
                [
                    (rng.choice([0.0, 0.0, 1.0, 1.0, None, 2.0]), random_vector())
                    for _ in range(400)
                ]
                + [(1.0, features) for features in malformed_vectors]
                + [(None, features) for features in extreme_vectors]
            )
        ],
        "score_log": _make_score_log_rows(rng),
        "trial_scores": _make_trial_score_rows(rng),
        "cars": _make_car_rows(rng),
    }


def _maybe_null(rng: random.Random, value):
    return None if rng.random() < 0.1 else value


def _make_inbox_rows(rng: random.Random) -> list[tuple]:
    texts = [None, "two\nlines\r\n", *EDGE_CASE_TEXTS]
    texts += [make_message(rng, i % 3 == 0) for i in range(150)]
    rows = []
    for i, text in enumerate(texts):
        sent_hour = rng.choice([2.5, rng.uniform(0, 72)])
        received_at = hours_after_start(
            sent_hour + rng.choice([-0.1, 0.01, 1, 1.001, 50])
        )
        route = _maybe_null(rng, rng.choice([1, 1, 2, 3])), _maybe_null(
            rng, rng.randrange(6)
        )
        rows.append(
            (
                2**62 + i,
                *route,
                _maybe_null(rng, hours_after_start(sent_hour)),
                received_at,
                text,
            )
        )
    sparse_day_rows = [
        (1, 1, 0, None, hours_after_start(500), None),
        (2, 1, 0, None, hours_after_start(600), "  "),
    ]
    rows += sparse_day_rows + rows[:20] + [rows[20]] * 90
    return rng.sample(rows, len(rows))


def _make_report_rows(rng: random.Random, inbox_rows: list[tuple]) -> list[tuple]:
    rows = []
    for report_id in range(200):
        message_id, _, _, _, received_at, _ = rng.choice(inbox_rows)
        reported_at = received_at + dt.timedelta(
            hours=rng.choice([-1, 0, 5, 5, 168, 168.001])
        )
        arrived_at = reported_at + dt.timedelta(days=rng.choice([0, 0, 9]))
        reported_message_id = rng.choice([message_id] * 10 + [None, 404])
        label = rng.choice([0.0, 1.0] * 4 + [-1.0, None])
        rows.append((report_id, reported_message_id, label, reported_at, arrived_at))
    return rows + rows[:30]


def _make_score_log_rows(rng: random.Random) -> list[tuple]:
    scorers = {
        "smooth": lambda label: rng.betavariate(1 + 2 * label, 2),
        "Smooth": lambda label: rng.choice([0.0, 0.1, 0.3, 0.7, 1.0]),
        "crowded": lambda label: 0.5 + rng.gauss(label, 1) * 1e-7,
        "constant": lambda label: 0.25,
    }
    rows = [
        ("unlabelled", None, 0.5, 1.0),
        ("all ham", 0.0, 0.2, 0.0),
        ("all spam", 1.0, 0.2, 0.0),
    ]
    for name in rng.choices([*scorers], [5, 2, 2, 2], k=900):
        label = float(rng.random() < 0.3)
        score = scorers[name](label)
        logged_values = rng.choice([label] * 20 + [-1.0]), score, float(score > 0.5)
        rows.append((name, *(_maybe_null(rng, value) for value in logged_values)))
    return [
        (n, name, hours_after_start(rng.uniform(0, 72)), *rest)
        for n, (name, *rest) in enumerate(rows)
    ]


def _make_trial_score_rows(rng: random.Random) -> list[tuple]:
    rows = []
    for search_id, n_examples in ((1, 400), (2, 20)):
        for example_id in range(n_examples):
            label = _maybe_null(rng, float(rng.random() < 0.4))
            margin = _maybe_null(rng, round(rng.gauss(label or 0, 1), 1))
            signed_zero = rng.choice([0.0, -0.0])
            margins = {
                (50, 0.1): margin,
                (100, 0.001): margin,
                (50, 0.001): signed_zero,
            }
            for hyperparams, value in margins.items():
                rows.append(
                    (search_id, *hyperparams, example_id % 3, example_id, label, value)
                )
    single_class_row = (3, 50, 0.1, 0, 1, 1.0, 2.0)
    failed_trial_row = (4, 50, 0.1, 0, 1, 0.0, None)
    return [*rows, single_class_row, failed_trial_row, *rows[:200], *[rows[7]] * 300]


def _make_car_rows(rng: random.Random) -> list[tuple]:
    names = [
        "alder",
        "alder",
        "Alder",
        "alder ",
        "",
        None,
        'birch, "tourer"',
        *NON_ASCII_CHARS,
    ]
    rows = [
        ("no mpg", None, 12, *[None] * 9),
        (None,) * 12,
        ("back\\slash\nline", 18.0, *[4] * 10),
    ]
    for _ in range(150):
        engine = (
            rng.choice([12.0, 18.0, 17.9, 31.5]),
            rng.choice([4, 6, 8]),
            120.5,
            90,
            3.9,
        )
        body = rng.choice([2.0, 3.21]), 17.0, rng.choice([0, 1]), rng.choice([0, 1, 55])
        values = *engine, *body, rng.randint(3, 6), 2
        rows.append((rng.choice(names), *(_maybe_null(rng, value) for value in values)))
    return rows + rows[:10]
