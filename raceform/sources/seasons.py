"""A Parquet table partitioned by season, where upserts rewrite only the affected partitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from raceform.errors import MissingTableError
from raceform.operators.joins import join_on
from raceform.operators.sieve import prefilter_by_keys, anti_join_keys
from raceform.session import releasing_shuffles
from raceform.sources.files import Location
from raceform.sources.formats import empty_table
from raceform.sources.snapshots import latest_version, new_version


class SeasonTable:
    """A table stored as ``season=<year>/version=<n>``, with a manifest of current versions.

    Files are visible only once a manifest references them, so an interrupted upsert is safe to
    retry.
    """

    def __init__(self, folder: Location, keys: Sequence[str]):
        self.folder = folder
        self.keys = keys
        self._manifests = folder / "_manifest"

    def exists(self) -> bool:
        return latest_version(self._manifests) is not None

    def season_folders(self) -> dict[str, str]:
        """Map each season partition to its current version folder."""
        manifest = latest_version(self._manifests)
        return manifest.facts["seasons"] if manifest else {}

    def read(self) -> DataFrame:
        manifest = latest_version(self._manifests)
        if manifest is None:
            raise MissingTableError(f"no table has been stored in {self.folder}")
        spark = self.folder.spark
        schema = StructType.fromJson(manifest.facts["schema"])
        paths = [f"{self.folder}/{s}/{v}" for s, v in manifest.facts["seasons"].items()]
        if not paths:
            return empty_table(spark, schema)
        reader = spark.read.schema(schema).option("basePath", self.folder.uri)
        return reader.parquet(*paths).to(schema)

    def upsert(self, updates: DataFrame) -> None:
        """Insert ``updates``, replacing any stored rows with matching keys.

        ``updates`` must have unique keys. It is scanned several times, so pass a stored or
        materialized table.
        """
        if not self.exists():
            self._replace_seasons(updates, [])
            return
        stored = self.read()
        update_keys = updates.select(*self.keys)
        # A correction may move a row to another season, so its old partition is rewritten too.
        matched = join_on(
            prefilter_by_keys(stored, update_keys), update_keys, self.keys, "left_semi"
        )
        seasons = matched.select("season").union(updates.select("season")).distinct()
        affected_seasons = [row.season for row in seasons.collect()]
        if affected_seasons:
            partition_rows = stored.filter(F.col("season").isin(affected_seasons))
            unchanged = anti_join_keys(partition_rows, update_keys)
            self._replace_seasons(
                unchanged.unionByName(updates, allowMissingColumns=True),
                affected_seasons,
            )

    def _replace_seasons(self, df: DataFrame, seasons: Sequence[int]) -> None:
        replaced_partitions = {f"season={season}" for season in seasons}
        current_versions = {
            s: v
            for s, v in self.season_folders().items()
            if s not in replaced_partitions
        }
        with releasing_shuffles(df.sparkSession), new_version(
            self._manifests
        ) as manifest:
            version = f"version={manifest.number}"
            writer = df.withColumn("version", F.lit(manifest.number)).write.mode(
                "append"
            )
            writer.partitionBy("season", "version").parquet(self.folder.uri)
            for season in self.folder.names("season=*"):
                if (self.folder / f"{season}/{version}").exists():
                    current_versions[season] = version
            manifest.facts.update(
                seasons=current_versions, schema=df.schema.toNullable().jsonValue()
            )
