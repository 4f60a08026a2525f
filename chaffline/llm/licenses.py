"""Detect the licence of each file in a directory tree, using only built-in DataFrame functions.

Passages containing licence keywords are compared with templates by TF-IDF cosine similarity,
computed as a join on shared terms. A file that declares no licence inherits one from the nearest
ancestor directory that has a licence file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chaffline.llm.license_templates import PROPRIETARY, TEMPLATES
from chaffline.operators.joins import lookup_join, measure_table_bytes
from chaffline.sources.tables import create_local_df
from chaffline.workspace import checkpoint, task_count

MIN_SIMILARITY = 0.5
UNRECOGNISED = "NOASSERTION"

LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)(un)?(licen[cs]e|copying)([-_][^/.]*|\.lesser)?(\.(md|txt|rst))?$"
)
LICENSE_KEYWORD_PATTERN = "(?i)licen[cs]|copyright|rights reserved|public domain|cc0"
TERM_PATTERN = r"[a-z0-9]+(?:\.[0-9]+)?"

# Each text is split three ways: into paragraphs, comment blocks and sentences.
PASSAGE_SPLIT_PATTERNS = (
    r"\n[ \t\r]*+\n",
    r"\n(?![ \t]*+(#|//|\*|--|;|%))",
    r"\n|(?<=[.!?]) ",
)


def scan_licenses(
    files: DataFrame,
    templates: DataFrame | None = None,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Detect the licence of each ``doc_id, path, text`` row.

    Returns ``doc_id, path, license, similarity, origin, stated_in, beside``.

    ``templates`` has ``license, text`` rows. ``origin`` is ``license_file``, ``header`` (a notice
    anywhere in the text), ``inherited`` or ``none``; ``stated_in`` is the file that was matched.
    Matches are ranked by shared term count weighted by similarity, except that "all rights
    reserved" ranks below any other licence. Ties are broken by name. An unmatched licence file is
    ``NOASSERTION``, which overrides licences in ancestor directories and is inherited unless the
    same directory has a recognised licence file. If a directory has several licence files, as with
    dual licensing, inheriting files get the best match as ``license`` and the other licence names
    in ``beside``, which is otherwise empty.

    Null or empty text declares no licence, long text is scanned in full, and a null path inherits
    nothing. All rows are preserved, including duplicates and null ids, and empty input gives empty
    output. Empty path segments and other columns are ignored.
    """
    if templates is None:
        templates = create_local_df(
            files.sparkSession, TEMPLATES, "license string, text string"
        )
    is_license_file = F.coalesce(
        F.col("path").rlike(LICENSE_FILE_PATTERN), F.lit(False)
    )
    # Read the texts once and pass only the few licence-related passages downstream.
    scanned = checkpoint(
        files.select(
            F.monotonically_increasing_id().alias("file"),
            "doc_id",
            "path",
            _parent_directory("path").alias("directory"),
            is_license_file.alias("is_license_file"),
            _extract_license_passages("text", is_license_file).alias("passages"),
        )
    )
    matches = checkpoint(_match_templates(scanned, templates, min_similarity))
    declared = scanned.drop("passages").join(matches, "file", "left")
    unrecognised = F.when(F.col("is_license_file"), UNRECOGNISED)
    declared = declared.withColumn("license", F.coalesce("license", unrecognised))

    with_inherited = lookup_join(
        declared, _resolve_inherited_licenses(scanned, declared), "directory", "left"
    )
    declares_license = F.col("license").isNotNull()
    origin = (
        F.when(F.col("is_license_file"), "license_file")
        .when(declares_license, "header")
        .when(F.col("above_license").isNotNull(), "inherited")
        .otherwise("none")
    )
    license_name, similarity, stated_in = (
        F.when(declares_license, F.col(name)).otherwise(F.col(f"above_{name}"))
        for name in ("license", "similarity", "path")
    )
    return with_inherited.select(
        "doc_id",
        "path",
        license_name.alias("license"),
        similarity.alias("similarity"),
        origin.alias("origin"),
        stated_in.alias("stated_in"),
        F.coalesce(F.when(~declares_license, F.col("above_beside")), F.array()).alias(
            "beside"
        ),
    )


def read_file_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read non-hidden, non-empty files as ``doc_id, path, text``, with URIs as paths."""
    path = F.col("_metadata.file_path")
    files = spark.read.text(folder, wholetext=True, recursiveFileLookup=True)
    return files.select(F.xxhash64(path), path, "value").toDF("doc_id", "path", "text")


def _parent_directory(path_col: str) -> Column:
    """Return a file's parent directory as ``/a/b``, or the empty string for the root."""
    normalised = F.regexp_replace(F.concat(F.lit("/"), path_col), "/+", "/")
    return F.regexp_replace(normalised, r"/[^/]*\z", "")


def _extract_license_passages(text_col: str, is_license_file: Column) -> Column:
    """Extract passages with licence keywords. A licence file's full text is also a passage."""
    parts = F.concat(
        *(F.split(text_col, pattern) for pattern in PASSAGE_SPLIT_PATTERNS)
    )
    full_text = F.when(is_license_file, F.col(text_col))
    passages = F.filter(
        F.array_append(parts, full_text),
        lambda part: part.rlike(LICENSE_KEYWORD_PATTERN),
    )
    return F.when(
        F.col(text_col).rlike(LICENSE_KEYWORD_PATTERN), F.array_distinct(passages)
    )


def _term_frequencies(texts: DataFrame, key: str) -> DataFrame:
    """Compute log-scaled term frequencies for the unigrams and bigrams of each text."""
    words = texts.select(
        key,
        F.regexp_extract_all(F.lower("text"), F.lit(TERM_PATTERN), 0).alias("words"),
    )
    # The last word has no successor, so its bigram is null and is dropped below.
    bigrams = F.transform(
        "words", lambda word, i: F.concat(word, F.lit(" "), F.get("words", i + 1))
    )
    return (
        words.select(
            key, F.explode(F.concat("words", F.array_compact(bigrams))).alias("term")
        )
        .groupBy(key, F.xxhash64("term").alias("term"))
        .agg((1 + F.log(F.count("*"))).alias("tf"))
    )


def _match_templates(
    scanned: DataFrame, templates: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the best ``file, license, similarity`` for each file that matches a template."""
    passages = scanned.select("file", F.explode("passages").alias("text"))
    passages = passages.withColumn("passage", F.xxhash64("text"))
    # Most passages are repeated boilerplate, so deduplicate them before scoring.
    unique_passages = passages.select("passage", "text").distinct()
    unique_passages = unique_passages.repartition(
        task_count(scanned.sparkSession), "passage"
    )
    cosines = _cosines(_term_frequencies(unique_passages, "passage"), templates)
    rank_key = F.struct(
        (F.col("license") == PROPRIETARY).alias("yields"),
        (-F.round(F.col("cosine") ** 2 * F.col("n_shared"), 9)).alias("shortfall"),
        "license",
        F.round("cosine", 9).alias("similarity"),
    )
    matched = checkpoint(
        cosines.where(F.col("cosine") >= min_similarity)
        .groupBy("passage")
        .agg(F.min(rank_key).alias("verdict"))
    )
    best = (
        passages.join(matched, "passage")
        .groupBy("file")
        .agg(F.min("verdict").alias("verdict"))
    )
    return best.select("file", "verdict.license", "verdict.similarity")


def _cosines(passages: DataFrame, templates: DataFrame) -> DataFrame:
    """Return ``passage, license, cosine, n_shared`` for passage-template pairs that share a term.

    IDF is computed from the templates only, so a file's score does not depend on other files.
    """
    templates = templates.select("license", "text").dropna().distinct()
    templates = templates.withColumn("template", F.xxhash64("license", "text"))
    unseen_idf = F.lit(1.0) + F.log(F.lit(1 + templates.count()))
    frequencies = _term_frequencies(templates, "template")
    idfs = frequencies.groupBy("term").agg(
        (unseen_idf - F.log(1 + F.count("*"))).alias("idf")
    )
    template_weights = checkpoint(
        frequencies.join(idfs, "term").withColumn("weight", F.col("tf") * F.col("idf"))
    )
    postings = template_weights.groupBy("term", "idf").agg(
        F.collect_list(F.struct("template", "weight")).alias("postings")
    )
    norms = template_weights.groupBy("template").agg(
        F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm")
    )
    size_bytes = measure_table_bytes(template_weights)

    # Add a posting with a null template and the passage's own weight, so that the same
    # aggregation also computes the passage's squared norm.
    passage_weight = F.col("tf") * F.coalesce("idf", unseen_idf)
    null_template = F.lit(None).cast("bigint").alias("template")
    self_posting = F.array(F.struct(null_template, passage_weight.alias("weight")))
    dot = F.sum(F.col("own_weight") * F.col("weight"))
    dot_products = (
        lookup_join(passages, postings, "term", "left", size_bytes)
        .select(
            "passage",
            passage_weight.alias("own_weight"),
            F.inline(F.coalesce(F.concat("postings", self_posting), self_posting)),
        )
        .groupBy("passage", "template")
        .agg(dot.alias("dot"), F.count("*").alias("n_shared"))
    )
    squared_norm = F.max(F.when(F.col("template").isNull(), F.col("dot")))
    passage_norm = F.sqrt(squared_norm.over(Window.partitionBy("passage")))
    license_norms = norms.join(templates.select("template", "license"), "template")
    return lookup_join(
        dot_products.withColumn("own_norm", passage_norm), license_norms, "template"
    ).select(
        "passage",
        "license",
        (F.col("dot") / (F.col("norm") * F.col("own_norm"))).alias("cosine"),
        "n_shared",
    )


def _resolve_inherited_licenses(scanned: DataFrame, declared: DataFrame) -> DataFrame:
    """Resolve each directory's licence from the nearest licence file in it or an ancestor."""
    rank_key = F.struct(
        (-F.coalesce("similarity", F.lit(0.0))).alias("doubt"),
        "license",
        "path",
        "similarity",
    )
    other_licenses = F.sort_array(F.array_remove("names", F.col("best.license"))).alias(
        "beside"
    )
    dir_licenses = checkpoint(
        declared.where("is_license_file")
        .groupBy(F.col("directory").alias("ancestor"))
        .agg(F.min(rank_key).alias("best"), F.collect_set("license").alias("names"))
        .select(
            "ancestor", "best.license", "best.similarity", "best.path", other_licenses
        )
    )
    depths = F.sequence(F.lit(1), F.size(F.split("directory", "/")))
    ancestors = (
        scanned.select("directory")
        .distinct()
        .withColumn("depth", F.explode(depths))
        .withColumn("ancestor", F.expr("substring_index(directory, '/', depth)"))
    )
    nearest = F.max(F.struct("depth", *dir_licenses.columns[1:])).alias("nearest")
    resolved = (
        lookup_join(ancestors, dir_licenses, "ancestor")
        .groupBy("directory")
        .agg(nearest)
    )
    inherited_cols = (
        F.col("nearest")[name].alias(f"above_{name}")
        for name in dir_licenses.columns[1:]
    )
    return checkpoint(resolved.select("directory", *inherited_cols))
