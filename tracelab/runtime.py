"""Session-level helpers: shared working folders and size-checked broadcasts."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by ``spark.checkpoint.dir``.

    Jobs that write intermediate tables or cut lineage put them below this folder,
    which every executor can reach.  The folder is never guessed: a session without
    the setting is a configuration error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; tracelab needs a shared folder for "
            "checkpoints and intermediate tables"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, job: str, fresh: bool = True) -> str:
    """A folder for ``job`` under the checkpoint root; a new one per call when ``fresh``."""
    base = f"{checkpoint_root(spark)}/tracelab/{job}"
    return f"{base}/{uuid.uuid4().hex}" if fresh else base


def read_if_stored(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame | None:
    """The table stored at ``path``, or None when the path does not exist.

    Any other failure to read is raised: taking it for "nothing stored" would make a job
    start over.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table below the shared checkpoint folder and read it back.

    Plans that use a costly table several times then compute it once, and its files outlive
    any executor.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def one_per_key(rows: DataFrame, key: str, order: tuple[str, ...] = ()) -> DataFrame:
    """One row per ``key``: of several, the least by ``order`` and then by the other columns.

    The keys that repeat are found from the key column alone.  Rows whose key stands once stay
    where they are, so a table with few repeated rows is not shuffled as a whole.
    """
    repeated = stored(rows.groupBy(F.col(key).alias("__key")).agg(F.count(F.lit(1)).alias("n"))
                      .where("n > 1").select("__key"), "repeated_keys")
    same = F.col(key).eqNullSafe(F.col("__key"))
    rest = [c for c in rows.columns if c != key and c not in order]
    first = (rows.join(repeated, same, "left_semi").groupBy(key)
             .agg(F.min(F.struct(*order, *rest)).alias("r")).select(key, "r.*"))
    return rows.join(repeated, same, "left_anti").unionByName(first)


# Target rows per partition of a materialised table that iterative jobs re-read.
ROWS_PER_PARTITION = 250_000


def materialize(df: DataFrame, rows_per_partition: int = ROWS_PER_PARTITION, cached: bool = False) -> DataFrame:
    """Cut lineage with a reliable checkpoint.

    The checkpoint files survive the loss of an executor.  With ``cached``, the result is kept
    in memory too, for fits that read it many times; they call ``unpersist`` when they end, and
    later plans read the checkpoint.  The table is
    cut into partitions of about ``rows_per_partition`` rows, so small tables do not
    pay for many near-empty tasks on every pass and large ones stay parallel.
    """
    checkpoint_root(df.sparkSession)
    saved = df.checkpoint(eager=True)
    n = saved.count()
    parts = max(1, -(-n // rows_per_partition))
    if parts != saved.rdd.getNumPartitions():
        saved = saved.repartition(parts).checkpoint(eager=True)
    return saved.persist() if cached else saved


def bounded_rows(df: DataFrame, limit: int, what: str) -> list:
    """Collect a table that is promised to be small, failing loudly if it is not."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"{what} has more than {limit} rows; it cannot be held on the driver")
    return rows


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join a side table that is usually small to a big one.

    Side tables such as repair rules and exclusion lists grow with the log, so they
    are not broadcast unconditionally.  Spark broadcasts them when their measured size
    is below ``spark.sql.autoBroadcastJoinThreshold`` (from file statistics at
    planning time, or from the actual shuffle size under adaptive execution) and
    otherwise plans a shuffle join, where adaptive execution splits skewed keys.
    """
    return big.join(small, on, how)
