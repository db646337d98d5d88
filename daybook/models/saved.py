"""Base class for models that persist a fitted pipeline to a directory."""

from dataclasses import dataclass
from typing import Self

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from daybook.sources.files import FileSystem


@dataclass(frozen=True)
class SavedModel:
    """Wraps a fitted `pipeline`, which is None if there was no training data."""

    pipeline: PipelineModel | None

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to `folder`, which must not already contain one."""
        FileSystem(spark, folder).make_folder(folder)
        if self.pipeline:
            self.pipeline.save(f"{folder}/pipeline")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a model previously saved to `folder`."""
        fs = FileSystem(spark, folder)
        if not fs.exists(folder):
            raise FileNotFoundError(f"There is no model at {folder}.")
        path = f"{folder}/pipeline"
        return cls(PipelineModel.load(path) if fs.exists(path) else None)
