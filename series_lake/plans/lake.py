"""Storage layout of the data lake for one environment."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from series_lake import schemas
from series_lake.execution import new_scratch_path
from series_lake.operators.manifest import current_entries
from series_lake.sources.keyed_table import KeyedTable

DEFAULT_ENV = "dev"
NATIONAL_POPULATION_FEED = "landing/population/"
REPORTS_PREFIX = "analytics/reports"


def get_store_address(env: str = DEFAULT_ENV) -> str:
    """Return the landing store's logical URI used in the manifest, independent of its mount point."""
    return f"lake://landing-{env}/"


@dataclass(frozen=True)
class Lake:
    """The storage roots of one environment. They must be accessible from all executors.

    If ``manifest`` is not set, landed files are not recorded in a manifest.
    """

    landing: str
    processed: str
    reports: str
    manifest: str | None = None
    env: str = DEFAULT_ENV

    @classmethod
    def under(cls, root: str, env: str = DEFAULT_ENV) -> "Lake":
        """Create a lake with all storage paths under ``root``."""
        root = root.rstrip("/")
        return cls(
            landing=f"{root}/raw",
            processed=f"{root}/processed",
            reports=f"{root}/{REPORTS_PREFIX}",
            manifest=f"{root}/manifest",
            env=env,
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in the cluster's shared scratch directory, for replays and test runs."""
        return cls.under(new_scratch_path(spark, "lake"))

    def table(self, name: str) -> str:
        """Return the path of a processed table."""
        return f"{self.processed}/{name}"

    def manifest_table(self, spark: SparkSession) -> KeyedTable:
        """Return the manifest table, which keeps the latest record for each landed path."""
        if not self.manifest:
            raise ValueError("This lake keeps no manifest")
        return KeyedTable(spark, self.manifest, schemas.MANIFEST_LOG, current_entries)
