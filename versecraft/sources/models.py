"""Saving and loading fitted models, with a completion marker.

Every save goes to a folder of its own, which counts only once its ``_complete``
marker exists; the marker is written last, so a save cut short by a lost driver or
executor is never taken for a usable model, and earlier models stay in use.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def _marker(path: str) -> str:
    return f"{path.rstrip('/')}/_complete"


def is_complete(spark: SparkSession, path: str) -> bool:
    try:
        return spark.read.json(_marker(path)).limit(1).count() > 0
    except AnalysisException:
        return False


def mark_complete(spark: SparkSession, path: str) -> None:
    stamp = datetime.now(timezone.utc).isoformat()
    spark.createDataFrame([(stamp,)], "saved_at STRING").write.mode("overwrite").json(_marker(path))


def new_version(path: str) -> str:
    """A folder below ``path`` for one save; it counts once it is marked complete."""
    return f"{path.rstrip('/')}/run={uuid.uuid4().hex}"


def newest_version(spark: SparkSession, path: str) -> str | None:
    """The folder below ``path`` that was marked complete last, if any."""
    try:
        marks = spark.read.schema("saved_at STRING").json(f"{path.rstrip('/')}/run=*/_complete")
        newest = marks.where("saved_at IS NOT NULL").orderBy(F.desc("saved_at")).select("_metadata.file_path").first()
    except AnalysisException:
        return None
    return newest and f"{path.rstrip('/')}/{newest.file_path.split('/')[-3]}"


def save_model(spark: SparkSession, model: PipelineModel, path: str) -> None:
    """Save as a new version below ``path``, then mark it complete; earlier versions stay until then and after."""
    out = new_version(path)
    model.write().save(f"{out}/model")
    mark_complete(spark, out)


def load_model(path: str) -> PipelineModel:
    """The newest complete version saved below ``path``."""
    newest = newest_version(SparkSession.active(), path)
    if newest is None:
        raise FileNotFoundError(f"no complete model below {path}")
    return PipelineModel.load(f"{newest}/model")
