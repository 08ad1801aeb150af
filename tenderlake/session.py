"""Session settings and the shared work folder.

Lineage is cut with reliable checkpoints or written tables in the folder the cluster names in
``spark.checkpoint.dir``. Only a local-mode session without that setting gets a fresh folder of its
own machine, which all its tasks share.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "tenderlake", conf: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; registers it with the context if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for lineage cuts")
        # A local session runs every task in this process, so a fresh folder of this machine is shared.
        import tempfile

        configured = tempfile.mkdtemp(prefix="tenderlake-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """A reliable checkpoint of ``df`` in the shared checkpoint folder (computed now)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def spread_for_python(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` hash-partitioned on ``keys`` into as many tasks as the session shuffles into (at least
    its cores), ahead of per-row Python work.

    Rows to score are small, so adaptive execution would pack a stage of them into very few tasks
    and leave the Python scoring on one core; an explicit partition count is kept as given. Keys
    that identify single pairs spread even one query with very many pairs over all tasks.
    """
    spark = df.sparkSession
    try:
        n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    except (TypeError, ValueError):
        n = 0
    return df.repartition(max(n, spark.sparkContext.defaultParallelism), *keys)


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for tables one run writes."""
    return f"{checkpoint_root(spark).rstrip('/')}/tenderlake-{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per application).

    A zip of the package is written to the shared checkpoint folder, whatever store that is, and
    added to the application, so that jobs also run where nobody passed ``--py-files``.
    """
    import io
    import os
    import zipfile

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, names in os.walk(package):
            for name in names:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package)))
    target = spark._jvm.org.apache.hadoop.fs.Path(f"{checkpoint_root(spark)}/tenderlake-{uuid.uuid4().hex[:12]}.zip")
    out = target.getFileSystem(spark._jsc.hadoopConfiguration()).create(target)
    try:
        out.write(packed.getvalue())
    finally:
        out.close()
    spark.sparkContext.addPyFile(target.toString())
    _SHIPPED.add(app)
