"""Replay a static table as a sequence of input batches for a streaming job."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame

from playerworth.session import new_scratch_dir
from playerworth.sources.files import HadoopFileSystem


def replay_batches(df: DataFrame, batch_id_col: Column) -> Iterator[str]:
    """Publish `df` in batches ordered by the integer `batch_id_col`, yielding the landing directory after each.

    A new directory is created under the shared directory. If `df` is empty, an empty directory is yielded once.
    """
    scratch_dir = new_scratch_dir(df.sparkSession, "replay")
    staging_dir = f"{scratch_dir}/waiting"
    landing_dir = f"{scratch_dir}/landing"
    df.withColumn("delivery", batch_id_col).write.partitionBy("delivery").parquet(
        staging_dir
    )
    fs = HadoopFileSystem(df.sparkSession, scratch_dir)
    batch_ids = sorted(
        int(name.removeprefix("delivery=")) for name in fs.names(staging_dir)
    )
    if not batch_ids:
        yield staging_dir
    for batch_id in batch_ids:
        fs.move(f"{staging_dir}/delivery={batch_id}", f"{landing_dir}/{batch_id}")
        yield landing_dir
