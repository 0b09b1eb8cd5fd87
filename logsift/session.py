"""Session helpers: where shared job state lives, and a local session."""

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job state.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder when
    it was set with ``setCheckpointDir``).  Streaming checkpoints and sink
    tables written by the jobs go below it, so every executor and a restarted
    driver see them.  On a cluster it must be set: a machine-local temporary
    folder would not survive a lost executor, so the call fails instead.  A
    single-machine (``local``) session without one gets a fresh folder of its
    own, set as its checkpoint folder.
    """
    sc = spark.sparkContext
    value = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not value:
        value = sc.getCheckpointDir()
    if not value and sc.master.startswith("local"):
        import tempfile

        sc.setCheckpointDir(tempfile.mkdtemp(prefix="logsift-"))
        value = sc.getCheckpointDir()
    if not value:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    return value.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder below the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/logsift/{job}/{uuid.uuid4().hex}"


def local_session(app: str = "logsift", cores: int = 8, checkpoint_dir: str | None = None) -> SparkSession:
    """A local session with the settings the jobs are tuned for.

    For development and tests only; on a cluster use the cluster's session.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


_SHIPPED = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers, once per context.

    Jobs that run Python on executors (the automaton rule matcher) pickle
    references to this package's functions.  Where the package is installed
    on the executors this is redundant but harmless; otherwise the package is
    zipped and added with ``addPyFile``, which Spark copies to every node.
    """
    import os
    import tempfile
    import zipfile

    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(package_dir)
    fd, path = tempfile.mkstemp(prefix="logsift-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(path)
    _SHIPPED.add(key)
