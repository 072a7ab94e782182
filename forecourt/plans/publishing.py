"""Publish the marts as plain Parquet directories at fixed paths for tools without manifest support.

Warehouse tables retain superseded directories for in-flight readers, so they must be read through
the table API. The published copies contain only current rows. Each directory records its source
version, so a run copies only what has changed and completes any interrupted publish.
"""

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame

from forecourt.functions.dates import month_start
from forecourt.session import settings_changed
from forecourt.sources.files import Folder
from forecourt.sources.tables import CONCURRENT_WRITERS_CONF
from forecourt.warehouse import Warehouse

# Parquet readers ignore files whose names begin with an underscore.
_VERSION = "_version"


@dataclass(frozen=True)
class PublishedMarts:
    """Paths of the published price fact table (partitioned by ``month``) and station dimension."""

    prices: str
    stations: str


def publish_plain_marts(warehouse: Warehouse) -> PublishedMarts:
    """Sync both published directories with the stored marts.

    New files are fully written to a staging directory before being swapped in. Replaced files are
    moved out of the published directories and listed by ``Warehouse.unused_folders``.
    """
    root = Folder(warehouse.spark, warehouse.published_folder)
    run_id = uuid4().hex
    staging_dir = f"_marts.draft-{run_id}"
    replaced_dir = f"_marts.replaced-{run_id}"

    def is_current(subdir: str, version: str) -> bool:
        return (
            root.has(f"{subdir}/{_VERSION}")
            and root.read_text(f"{subdir}/{_VERSION}") == version
        )

    def write_staged(df: DataFrame, mart: str, *partition_cols: str) -> None:
        path = f"{root.path}/{staging_dir}/{mart}"
        with settings_changed(warehouse.spark, CONCURRENT_WRITERS_CONF):
            df.write.partitionBy(*partition_cols).parquet(path, compression="zstd")

    def commit_staged(subdir: str, version: str) -> None:
        root.write_text(f"{staging_dir}/{subdir}/{_VERSION}", version)
        root.swap_in(f"{staging_dir}/{subdir}", subdir, f"{replaced_dir}/{subdir}")

    versions = warehouse.prices.month_versions()
    month_dirs = {month: f"prices/month={month}" for month in versions}
    if changed := [
        month
        for month, subdir in month_dirs.items()
        if not is_current(subdir, versions[month])
    ]:
        prices = warehouse.prices.read_months(changed)
        write_staged(prices.withColumn("month", month_start()), "prices", "month")
    for month in changed:
        commit_staged(month_dirs[month], versions[month])
    for stale_dir in set(root.glob("prices/month=*")) - set(month_dirs.values()):
        root.rename(stale_dir, f"{replaced_dir}/{stale_dir}")
    root.make("prices")

    version = warehouse.stations.version()
    if not is_current("stations", version):
        write_staged(warehouse.stations.read(), "stations")
        commit_staged("stations", version)
    return PublishedMarts(f"{root.path}/prices", f"{root.path}/stations")
