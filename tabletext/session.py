"""Session helpers: a recommended session and the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Settings every job here is written for: adaptive execution (runtime
# coalescing of small shuffle partitions, skew-join splitting) and UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "tabletext",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or get) a session with :data:`RECOMMENDED_CONF` applied.

    On a cluster leave ``master`` unset so spark-submit decides; size
    ``shuffle_partitions`` to the data (roughly input bytes / 128 MB).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    conf_value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf_value:
        return conf_value
    try:
        session_value = spark.conf.get("spark.checkpoint.dir", None)
    except Exception:
        session_value = None
    if session_value:
        return session_value
    return spark.sparkContext.getCheckpointDir()


def work_root(spark: SparkSession) -> str:
    """The shared folder that stage tables, outputs and stream progress go to.

    It is the cluster's ``spark.checkpoint.dir`` so that every executor and a
    restarted driver see the same files. A session without it is an error:
    a folder chosen here could be one machine's own and be lost with it.
    """
    configured = _configured_checkpoint_dir(spark)
    if not configured:
        raise ValueError("set spark.checkpoint.dir to a folder that the whole cluster shares")
    return configured.rstrip("/")


def frozen(df: DataFrame) -> DataFrame:
    """``df`` computed once and saved in the cluster's checkpoint folder.

    Use it for a small intermediate result that is not a pure function of
    its input rows (a sketch merges partial results in arrival order): when
    an executor is lost and part of the lineage is recomputed, every later
    use still sees the same rows.
    """
    spark = df.sparkSession
    root = work_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        # The folder was named in the session's settings after start-up.
        spark.sparkContext.setCheckpointDir(root)
    return df.checkpoint(eager=True)
