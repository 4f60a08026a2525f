"""Save, load and publish models.

A model folder holds a ``token_vectors`` table and a ``spam_models`` table of logistic models that
share those vectors. The model with the highest ``model_id`` is active. A saved classifier uses the
same layout, plus ``settings.json``, so every scoring job can use it.

A registry is a folder of published model folders. Any function that reads a model folder also
accepts a registry path, which resolves to the latest published model folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chaffline.operators.classifier import TextClassifier
from chaffline.operators.embedding import WordVectors
from chaffline.operators.scoring import LinearModel
from chaffline.sources import folders
from chaffline.sources.tables import SCHEMAS, read_table, create_local_df, table_path

MODELS_PER_PASS = 16


def save_classifier(classifier: TextClassifier, folder: str, model_id: int = 1) -> None:
    """Write a new model folder. Weights are written last, so a partial folder fails to load."""
    spark = classifier.vectors.table.sparkSession
    model = classifier.model
    classifier.vectors.table.write.parquet(table_path(folder, "token_vectors"))
    folders.write_json(spark, f"{folder}/settings.json", classifier.settings)
    model_df = create_local_df(
        spark, [(model_id, model.intercept, model.weights)], SCHEMAS["spam_models"]
    )
    model_df.write.parquet(table_path(folder, "spam_models"))


def load_classifier(spark: SparkSession, folder: str) -> TextClassifier:
    """Load the active classifier from a model folder."""
    folder = resolve_model_folder(spark, folder)
    settings_path = f"{folder}/settings.json"
    settings = (
        folders.read_json(spark, settings_path)
        if folders.exists(spark, settings_path)
        else {}
    )
    _, model = load_active_model(spark, folder)
    return TextClassifier(
        load_vectors(spark, folder, len(model.weights)), model, settings
    )


def load_vectors(
    spark: SparkSession, folder: str, width_if_empty: int = 0
) -> WordVectors:
    """Load the word vectors from a model folder."""
    vectors_df = read_table(spark, resolve_model_folder(spark, folder), "token_vectors")
    return WordVectors.measure(vectors_df, width_if_empty)


def load_active_model(spark: SparkSession, folder: str) -> tuple[int, LinearModel]:
    """Return ``(model_id, model)`` for the highest ``model_id`` in a model folder."""
    latest = _collect_latest_models(
        read_table(spark, resolve_model_folder(spark, folder), "spam_models"), 1
    )
    if not latest:
        raise ValueError(f"no model is stored in {folder}")
    return latest.popitem()


def iter_model_batches(
    spark: SparkSession, folder: str
) -> Iterator[dict[int, LinearModel]]:
    """Yield all models keyed by id, latest first, in batches small enough to score in one pass."""
    models_df = read_table(spark, resolve_model_folder(spark, folder), "spam_models")
    while batch := _collect_latest_models(models_df, MODELS_PER_PASS):
        yield batch
        if len(batch) < MODELS_PER_PASS:
            return
        models_df = models_df.where(F.col("model_id") < min(batch))


def publish_classifier(
    registry: str, model_id: int, classifier: TextClassifier
) -> None:
    """Add a model folder to a registry. It becomes visible only after it is fully written."""
    folder_name = f"model-{model_id}-{uuid.uuid4().hex}"
    save_classifier(classifier, f"{registry}/{folder_name}", model_id)
    spark = classifier.vectors.table.sparkSession
    folders.write_json(
        spark, f"{registry}/published/{model_id}.json", {"folder": folder_name}
    )


def find_latest_published(spark: SparkSession, registry: str) -> str | None:
    """Return the published model folder with the highest id, or ``None`` if there is none."""
    manifests = folders.list_folder(spark, f"{registry}/published")
    if not manifests:
        return None
    latest = max(manifests, key=lambda name: int(name.removesuffix(".json")))
    return f"{registry}/{folders.read_json(spark, f'{registry}/published/{latest}')['folder']}"


def resolve_model_folder(spark: SparkSession, folder: str) -> str:
    """Resolve a path to a model folder. Call once per job, so a promotion cannot mix versions."""
    return find_latest_published(spark, folder) or folder


def _collect_latest_models(models_df: DataFrame, limit: int) -> dict[int, LinearModel]:
    rows = models_df.orderBy(F.desc("model_id")).take(limit)
    return {
        row.model_id: LinearModel(row.intercept, tuple(row.weights)) for row in rows
    }
