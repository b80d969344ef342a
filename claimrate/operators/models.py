"""Load a saved model of whatever kind it is."""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

from claimrate.operators.forest import ForestModel, saved_model
from claimrate.operators.tariff import TariffModel
from claimrate.sources.storage import join_path

KINDS = {model.kind: model for model in (ForestModel, TariffModel)}


def load_model(spark: SparkSession, path: str) -> ForestModel | TariffModel:
    """The latest model saved under ``path``; ``FileNotFoundError`` naming the path if there is none."""
    meta = json.loads(spark.read.text(join_path(saved_model(spark, path), "metadata")).collect()[0][0])
    return KINDS[meta.get("kind", ForestModel.kind)].load(spark, path)
