"""Export data as plain zstd-compressed Parquet for consumers outside the warehouse."""

from collections.abc import Sequence
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from forecourt.sources.files import Folder


def export_rows(
    df: DataFrame, output_dir: str, name: str, *, single_file: bool = False
) -> str:
    """Write the DataFrame to ``<output_dir>/<name>.parquet`` and return that path.

    Output is staged and only renamed into place once complete, so a failed export leaves the
    previous one readable. The previous export is backed up as ``_<name>.replaced-<id>``. If a
    process is killed between the two renames, the next export completes the swap first.

    ``single_file`` is for consumers that cannot read multiple part files. The query still runs in
    parallel, but a single task writes all the output, so use it only for small results.
    """
    root = Folder(df.sparkSession, output_dir)
    export_id = uuid4().hex
    target_name = f"{name}.parquet"
    staging_name = f"_{name}.draft-{export_id}"
    _finish_interrupted_swap(root, name)
    if single_file:
        df = df.repartition(1)
    df.write.parquet(f"{root.path}/{staging_name}", compression="zstd")
    root.swap_in(staging_name, target_name, f"_{name}.replaced-{export_id}")
    return f"{root.path}/{target_name}"


def select_from(
    spark: SparkSession,
    table: str,
    columns: Sequence[str] = (),
    row_filter: str | None = None,
) -> DataFrame:
    """Read a table or view with an optional projection and filter.

    Empty ``columns`` selects all columns. ``row_filter`` is a SQL predicate, which may reference
    columns that are not selected. Both are pushed down to the scan.
    """
    return spark.table(table).filter(row_filter or "true").select(*columns or "*")


def export_table(
    spark: SparkSession,
    table: str,
    output_dir: str,
    columns: Sequence[str] = (),
    row_filter: str | None = None,
    *,
    single_file: bool = False,
) -> str:
    """Export the result of :func:`select_from` under the table's name and return the path."""
    df = select_from(spark, table, columns, row_filter)
    return export_rows(df, output_dir, table, single_file=single_file)


def export_query(
    spark: SparkSession,
    sql_file: Path | str,
    output_dir: str,
    *,
    single_file: bool = False,
) -> str:
    """Run the query in a SQL file, export the result under the file's stem and return the path."""
    sql_file = Path(sql_file)
    df = spark.sql(sql_file.read_text(encoding="utf-8"))
    return export_rows(df, output_dir, sql_file.stem, single_file=single_file)


def find_unused_exports(spark: SparkSession, output_dir: str) -> list[str]:
    """Return the paths of replaced or incomplete exports."""
    root = Folder(spark, output_dir)
    return [f"{root.path}/{name}" for name in root.glob("_*.{draft,replaced}-*")]


def _finish_interrupted_swap(root: Folder, name: str) -> None:
    """Publish a staged export left by an interrupted swap.

    This is safe because the matching backup is only created once the staged export is complete.
    """
    for backup_name in (
        [] if root.has(f"{name}.parquet") else root.glob(f"_{name}.replaced-*")
    ):
        if root.has(staging_name := f"_{name}.draft-{backup_name.rpartition('-')[2]}"):
            root.rename(staging_name, f"{name}.parquet")
