"""Fitted models in a folder of their own, of which the newest is in service."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import SparkSession

from spendcast.operators.linear_model import LinearModel
from spendcast.versions import VersionLog


class ModelStore:
    """Puts a model in service in one step, for jobs that are running as well.

    A version holds all parameters of a model, and the folder of its saved pipeline if there is one.
    Earlier versions are kept.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._versions = VersionLog(spark, folder)

    def promote(self, model: LinearModel, pipeline: str | None = None) -> int:
        """Put ``model`` in service and return its version."""
        return self._versions.publish({"model": asdict(model), "pipeline": pipeline})

    def in_service(self) -> LinearModel | None:
        """The model in service, or None before the first."""
        found = self._versions.latest()
        if found is None:
            return None
        return LinearModel(**{name: tuple(value) if isinstance(value, list) else value
                              for name, value in found["model"].items()})

    def pipeline(self) -> str | None:
        """Where the pipeline of the model in service is saved."""
        return (self._versions.latest() or {}).get("pipeline")
