"""Session helpers: building a session and locating shared storage for checkpoints and outputs."""

from __future__ import annotations

import threading
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "mercato",
                  extra: dict | None = None) -> SparkSession:
    """A session with the settings every job here assumes.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run time, and splits
    skewed join partitions. Timestamps carry no zone, so the session zone is fixed to UTC.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming progress need it; it must be on storage every
    executor and the driver can reach. When the session names none, a ``_checkpoints`` folder
    under the session's warehouse folder is used in local mode and recorded in the session; on a
    cluster that folder may be one machine's own, so the setting is required there.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors and the driver share")
        path = f"{warehouse_dir(spark)}/_checkpoints"
        spark.conf.set("spark.checkpoint.dir", path)
    jsc = spark.sparkContext._jsc
    if not jsc.getCheckpointDir().isPresent():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def warehouse_dir(spark: SparkSession) -> str:
    """The session's warehouse folder (``spark.sql.warehouse.dir``), where published tables go."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def fresh_subdir(base: str, prefix: str) -> str:
    """A new, unique folder name under ``base`` for one run's scratch output."""
    return f"{base.rstrip('/')}/{prefix}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set = set()
_SHIP_LOCK = threading.Lock()


def ship_code(spark: SparkSession) -> None:
    """Make this package importable in executor Python workers (as ``--py-files`` would).

    Jobs with pandas UDFs call this once per session: the package is zipped on the driver and
    added with ``SparkContext.addPyFile``, which distributes it to every executor.
    """
    import os
    import tempfile
    import zipfile

    sc = spark.sparkContext
    key = sc.applicationId
    with _SHIP_LOCK:
        if key in _SHIPPED:
            return
        _ship(sc)
        _SHIPPED.add(key)


def _ship(sc) -> None:
    import os
    import tempfile
    import zipfile

    root = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(root)
    target = os.path.join(tempfile.mkdtemp(prefix="mercato-code-"), "mercato.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for dirpath, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(dirpath, name)
                    zf.write(full, os.path.relpath(full, parent))
    sc.addPyFile(target)
