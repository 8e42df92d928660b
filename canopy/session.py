"""Session helpers: a tuned SparkSession and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job here relies on. AQE re-plans joins and coalesces
# partitions at run time; UTC keeps timestamps comparable across machines.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "canopy", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a SparkSession with the settings above.

    On a cluster, leave ``master`` unset and pass ``spark.checkpoint.dir``
    (a shared folder) in ``extra`` or through spark-submit.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written tables, stream state and checkpoints.

    It is ``spark.checkpoint.dir`` when the session names one. A local-mode
    session without it gets a fresh folder of its own, since every task then
    runs on the same machine; a cluster session without it is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="canopy-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.removeprefix("file:")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder under the shared root for one run of ``job``."""
    path = os.path.join(shared_root(spark), job, uuid.uuid4().hex)
    return path


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per application.

    Jobs that run Python on executors (Arrow batch functions, stream state)
    call this. It zips the installed package into a temporary folder of the
    driver's and adds it with ``addPyFile``, which sends it to the executors as
    ``--py-files`` would.
    """
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="canopy-"), "canopy.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, dirs, files in os.walk(package_dir):
            dirs[:] = [d for d in dirs if d != "__pycache__"]
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)


def materialize(df):
    """Compute ``df`` once and cut its lineage with a reliable checkpoint in
    the shared checkpoint folder. Used for small aggregates that several
    branches of one job read, so the scan below them runs once."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
