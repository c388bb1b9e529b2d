"""File system utilities for storage shared by all executors."""

import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from formulary.errors import UnrecognizedOutputError, MissingInputError
from formulary.session import overridden

_scratch_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def _resolve(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path objects for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and directories matching a path or glob pattern."""
    fs, hadoop_path = _resolve(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def existing_folders(spark: SparkSession, path: str, names: Iterable[str]) -> list[str]:
    """Return the named subdirectories of ``path`` that exist, without listing the parent directory."""
    fs = _resolve(spark, path)[0]
    to_hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    return [
        f"{path}/{name}"
        for name in names
        if fs.isDirectory(to_hadoop_path(f"{path}/{name}"))
    ]


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit file listing to one task per core, avoiding the overhead of one task per directory."""
    n_cores = spark.sparkContext.defaultParallelism
    return overridden(
        spark,
        {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(n_cores)},
    )


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a single file."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.isFile(hadoop_path)


def largest_file_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of the largest file in a directory (non-recursive)."""
    fs, hadoop_path = _resolve(spark, path if is_file(spark, path) else f"{path}/*")
    return max(
        (status.getLen() for status in fs.globStatus(hadoop_path) or ()), default=0
    )


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so it resolves the same way on every node."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer, raising if the path is non-empty and does not look like Spark output."""
    spark = df.sparkSession
    fs, hadoop_path = _resolve(spark, path)
    output_markers = glob_paths(
        spark, f"{path}/{{_SUCCESS,_temporary,part-00000*,source=*}}"
    )
    if (
        not output_markers
        and fs.exists(hadoop_path)
        and fs.listStatusIterator(hadoop_path).hasNext()
    ):
        raise UnrecognizedOutputError(
            f"{path} is not a table that Spark wrote, so it is not replaced"
        )
    return df.write.mode("overwrite").option("partitionOverwriteMode", "static")


def shared_root(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise MissingInputError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="formulary-"))
    return sc.getCheckpointDir()


def unique_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the shared root."""
    return f"{shared_root(spark)}/formulary/{prefix}-{uuid.uuid4().hex}"


def new_scratch_folder(spark: SparkSession) -> str:
    """Create an empty directory under the shared root, deleted when the `scratch_scope` or application exits."""
    path = unique_scratch_path(spark, "scratch")
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)
    if scope := _scratch_scope.get():
        scope.callback(fs.delete, hadoop_path, True)
    else:
        fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch directories created in this context on exit, so streaming jobs do not accumulate them."""
    with ExitStack() as scope:
        scope.callback(_scratch_scope.reset, _scratch_scope.set(scope))
        yield
