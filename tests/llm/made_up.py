"""Small test corpora. All words, toxic terms and low-quality text are synthetic."""

from __future__ import annotations

import random
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chaffline.llm.tables import SCHEMAS
from chaffline.sources.tables import create_local_df, table_path

SYLLABLES = "ka lo mi ne su ta ri po ve du ché ño".split()
TOXIC_WORDS = {"en": ["grubwit", "snarf"], "xx": ["zorblax", "zorblaxen", "zorblaxig"]}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "One  TWO\tthree\n",
    "ÀÉ Straße İΣΑΣ, à×b÷c. é, ́x ≮",
    "no break em\u0085next\x1cfile 　wide    ",
    "it's they'RE we'll 'd 's. 3.14 1,000 ½ ²",
    "😀👩‍👩‍👧 汉字没有空格。 عربى \x00 �",
    "  leading and trailing  \n\n\n  x\r\n",
    "<|endoftext|> is only text here<|startoftext|>",
    "x" * 5000,
]


def prose(rng: random.Random, n_words: int) -> str:
    """Generate text from random words of one to four syllables."""
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def junk(rng: random.Random, n_words: int) -> str:
    """Generate low-quality text by uppercasing words, appending symbols or repeating words."""
    corrupt_word = rng.choice(
        [lambda w: f"{w.upper()}!!", lambda w: f"{w}$#%", lambda w: f"{w} " * 9 + w]
    )
    return " ".join(map(corrupt_word, prose(rng, n_words).split()))


def insulting(rng: random.Random, n_words: int, lang: str = "en") -> str:
    """Generate text with three toxic words inserted at random positions."""
    words = prose(rng, n_words).split()
    for _ in range(3):
        words.insert(rng.randrange(len(words) + 1), rng.choice(TOXIC_WORDS[lang]))
    return " ".join(words)


def make_texts_df(spark: SparkSession, rows) -> DataFrame:
    """Create a ``doc_id, text`` DataFrame with multiple partitions."""
    return create_local_df(spark, rows, "doc_id bigint, text string").repartition(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns whose names collide with those an operator uses."""
    return df.withColumns({name: F.lit("the caller's") for name in names})


def write_tables(spark: SparkSession, folder: Path, **tables) -> str:
    """Write each table to ``folder`` as Parquet, using its declared schema."""
    for name, rows in tables.items():
        create_local_df(spark, rows, SCHEMAS[name]).write.parquet(
            table_path(str(folder), name)
        )
    return str(folder)


def make_labelled_corpus(n_documents: int = 600) -> dict[str, list[tuple]]:
    """Generate ``documents`` in two languages and their ``labels``: 20% low quality, 20% toxic."""
    rng, documents, labels = random.Random(0), [], []
    for doc_id in range(n_documents):
        lang = rng.choice([*TOXIC_WORDS])
        n_words = rng.randint(40, 200)
        category = doc_id % 5
        text = {0: junk, 1: partial(insulting, lang=lang)}.get(category, prose)(
            rng, n_words
        )
        documents.append((doc_id, text, lang, "made up", len(text)))
        labels.append((doc_id, int(category != 0), int(category == 1)))
    return {"documents": documents, "labels": labels}
