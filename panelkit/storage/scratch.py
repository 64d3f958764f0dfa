"""Intermediate results, stored in the cluster's shared checkpoint directory so that they survive executor loss."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from panelkit.errors import PanelError
from panelkit.storage.folders import Folder, TemporaryFolder

# Scratch folders created by the current ``materialize_steps`` step or ``passing_scratch`` block.
_STEP_SCRATCH_FOLDERS: ContextVar[list[TemporaryFolder]] = ContextVar("made_by_step")


def get_scratch_root(spark: SparkSession) -> Folder:
    """The folder named by ``spark.checkpoint.dir`` or, where that is unset, one in the session's warehouse."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        root = f"{spark.conf.get('spark.sql.warehouse.dir')}/panelkit-scratch"
        if root.startswith("file:") and not sc.master.startswith("local"):
            raise PanelError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(_create_temp_subfolder(Folder(spark, root)).path)
    return Folder(spark, root)


def create_scratch_folder(spark: SparkSession) -> Folder:
    """Create an empty shared folder that is deleted when the enclosing step ends, or otherwise at application exit."""
    folder = _create_temp_subfolder(get_scratch_root(spark))
    _STEP_SCRATCH_FOLDERS.get([]).append(folder)
    return folder


def materialize(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet, so that it is computed once and each later scan can prune columns."""
    spark = frame.sparkSession
    target = create_scratch_folder(spark) / "rows"
    # Intermediate results are mostly doubles, for which dictionary encoding costs more than it saves.
    frame.write.option("parquet.enable.dictionary", False).parquet(target.path)
    return spark.read.schema(frame.schema).parquet(target.path)


def materialize_steps(
    frame: DataFrame, steps: Sequence[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply the steps in order, materializing after each one and keeping only the final result.

    Once a step's result is materialized, its scratch tables and the previous step's result are deleted.
    """
    if not steps:
        return frame
    token = _STEP_SCRATCH_FOLDERS.set(scratch_folders := [])
    try:
        result_df = steps[-1](materialize_steps(frame, steps[:-1]))
    finally:
        _STEP_SCRATCH_FOLDERS.reset(token)
    materialized_df = materialize(result_df)
    for folder in scratch_folders:
        folder.discard()
    return materialized_df


@contextmanager
def passing_scratch() -> Iterator[None]:
    """Delete the scratch tables created in the block on exit. The block must write its result before then."""
    token = _STEP_SCRATCH_FOLDERS.set(scratch_folders := [])
    try:
        yield
    finally:
        _STEP_SCRATCH_FOLDERS.reset(token)
        for folder in scratch_folders:
            folder.discard()


def checkpoint_dataframe(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame. Use this when later scans read whole rows and would not benefit from column pruning."""
    get_scratch_root(frame.sparkSession)
    return frame.checkpoint()


def _create_temp_subfolder(root: Folder) -> TemporaryFolder:
    return root.temporary_child(f"panelkit-{uuid.uuid4().hex}")
