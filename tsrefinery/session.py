"""Session helpers: the shared work folder and per-run scratch locations.

Jobs that write intermediate tables, stream checkpoints or landed files put them under
the cluster's shared checkpoint folder (``spark.checkpoint.dir``), which every executor
can reach and which survives the loss of an executor.  Nothing is written to a
machine-local temporary folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint dir).

    A local session without either (a developer machine, a test) gets a fresh private
    folder, registered as its checkpoint dir; on a cluster the setting is required.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        import tempfile

        folder = tempfile.mkdtemp(prefix="tsrefinery-")
        spark.sparkContext.setCheckpointDir(folder)
        folder = spark.sparkContext.getCheckpointDir() or folder
    return folder.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder ``<shared>/tsrefinery/<name>/<uuid>`` for one run of one job."""
    return f"{shared_dir(spark)}/tsrefinery/{name}/{uuid.uuid4().hex}"


def side_by_side(steps: Sequence[Callable[[], Result]]) -> list[Result]:
    """Run steps that don't need each other at the same time; returns their results in order.

    Spark fills the cores that one step's jobs leave idle with tasks of the others.  If a step fails,
    the others still finish before its error is raised.
    """
    if not steps:
        return []
    with ThreadPoolExecutor(len(steps)) as pool:
        running = [pool.submit(inheritable_thread_target(step)) for step in steps]
    return [step.result() for step in running]
