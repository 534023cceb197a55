"""Persistence of fitted models between runs."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from typing import ClassVar, Self

from pyspark.sql import SparkSession

from tillhouse import storage
from tillhouse.lake import Lake


@dataclass(frozen=True)
class StoredModel:
    """Base class for models whose fields are JSON-serialisable."""

    name: ClassVar[str]

    def save(self, spark: SparkSession, lake: Lake) -> None:
        """Write the model to the lake as JSON, overwriting any model with the same name."""
        storage.write_text(
            spark, lake.model_path(self.name), json.dumps(asdict(self), indent=2)
        )

    @classmethod
    def load(cls, spark: SparkSession, lake: Lake) -> Self:
        """Load the most recently saved model."""
        return cls(**json.loads(storage.read_text(spark, lake.model_path(cls.name))))
