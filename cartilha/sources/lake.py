"""The data lake layers of one deployment, stored under a common root directory."""

from posixpath import basename

from pyspark.sql import SparkSession

from cartilha.sources.scratch import new_scratch_path
from cartilha.sources.tables import Namespace

LAYERS = ("bronze", "silver", "gold", "ops")


class Lake:
    """Bronze (raw), Silver (cleaned) and Gold (analytics) namespaces, plus ``ops`` for logs and check results.

    ``prefix`` is prepended to each namespace name, so that multiple lakes can share a catalog.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        prefix: str = "",
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.layers = {
            layer: Namespace(spark, prefix + layer, f"{self.root}/{layer}", file_format)
            for layer in LAYERS
        }
        self.bronze, self.silver, self.gold, self.ops = self.layers.values()

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in the cluster's shared directory, for ad hoc runs."""
        root = new_scratch_path(spark, "lake")
        return cls(spark, root, prefix=f"{basename(root)}_")

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location of a stream."""
        return f"{self.root}/checkpoints/{stream_name}"

    def model_folder(self, model_name: str) -> str:
        """Return the directory containing the saved versions of a model."""
        return f"{self.root}/models/{model_name}"
