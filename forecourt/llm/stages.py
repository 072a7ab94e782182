"""Run pipeline stages with checkpoints so that an interrupted run can resume."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm.inputs import read_benchmark, read_documents, read_labels
from forecourt.operators.sets import union_all
from forecourt.sources.tables import Table

#: Takes the session, the remaining documents and the data directory; returns the documents to keep.
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_LINEAGE_KEY = "made_from"

log = logging.getLogger(__name__)


def resume_stages(
    spark: SparkSession,
    data_dir: str,
    stages: Sequence[tuple[str, Stage]],
    checkpoint_dir: str,
) -> DataFrame:
    """Return the documents that pass all stages, saving a table per stage in ``checkpoint_dir``.

    Each table records its input version, and its stage is skipped while that version is unchanged.
    An interrupted stage is rerun, and a changed input file reruns all stages. Code changes are not
    detected and require a new checkpoint directory. Nothing in the directory is ever deleted.
    """
    docs = read_documents(spark, data_dir)
    input_version = _fingerprint_tables(
        docs, read_labels(spark, data_dir), read_benchmark(spark, data_dir)
    )
    for name, stage in stages:
        table = Table(spark, f"{checkpoint_dir}/{name}")
        if table.progress(_LINEAGE_KEY) == input_version:
            log.info("Stage %s is finished already", name)
        else:
            table.overwrite(stage(spark, docs, data_dir), {_LINEAGE_KEY: input_version})
        docs = table.read()
        input_version = table.version()
    return docs


def _fingerprint_tables(*tables: DataFrame) -> str:
    """Fingerprint the path, size and modification time of every table file that contains rows."""

    def hash_file_metadata(df: DataFrame) -> DataFrame:
        metadata = df.metadataColumn("_metadata")
        fields = metadata.file_path, metadata.file_size, metadata.file_modification_time
        return df.select(F.xxhash64(*fields).alias("file"))

    return str(
        union_all(map(hash_file_metadata, tables))
        .distinct()
        .agg(F.bit_xor("file"))
        .first()[0]
    )
