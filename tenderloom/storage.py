"""File system helpers and intermediate tables on storage shared by all executors."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, closing, contextmanager
from contextvars import ContextVar

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from tenderloom.session import session_settings

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_LOCAL_MASTER_PATTERN = re.compile(r"local(\[.*\])?")
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# A scan reads thousands of rows per batch, but a batch never spans more than one row group.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 16,
}

_scoped_folders: ContextVar[list[str]] = ContextVar("scoped_folders")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``, for any URI scheme."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_mounted(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is on a local or mounted file system, which non-Hadoop libraries can open."""
    return _resolve_hadoop_path(spark, path)[0].getUri().getScheme() == "file"


def to_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so that it resolves the same way in every process."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a path or glob matches any file or directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def get_input_root(spark: SparkSession, pattern: str) -> str:
    """Return the base directory of a path or glob, in the format Spark uses for file listings."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    root = fs.makeQualified(hadoop_path)
    while re.search(r"[*?\[{]", root.toString()) or fs.isFile(root):
        root = root.getParent()
    return root.toString().rstrip("/")


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's entries, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def find_any_entry(spark: SparkSession, directory: str) -> str | None:
    """Return the path of one entry without a full listing, or None if the directory is empty or missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    entries = fs.listStatusIterator(hadoop_path) if fs.exists(hadoop_path) else None
    return (
        entries.next().getPath().toString() if entries and entries.hasNext() else None
    )


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file and its parent directories. Fails if the file already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, False).close()


def try_create_marker(spark: SparkSession, path: str) -> bool:
    """Like :func:`create_marker`, but return True if this call created the file and False if it already existed."""
    try:
        create_marker(spark, path)
    except Py4JJavaError:
        if not exists(spark, path):
            raise
        return False
    return True


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, creating its parent directories. Fails if the file already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def archive(spark: SparkSession, path: str, archive_dir: str) -> None:
    """Move ``path`` into ``archive_dir``, keeping its name. Does nothing if ``path`` does not exist."""
    (fs, source), (_, destination) = _resolve_hadoop_path(
        spark, path
    ), _resolve_hadoop_path(spark, archive_dir)
    if fs.exists(source) and not (
        fs.mkdirs(destination) and fs.rename(source, destination)
    ):
        raise OSError(f"{path} could not be archived in {archive_dir}")


def estimate_input_sizes(df: DataFrame) -> list[int]:
    """Estimate the stored bytes of each input of ``df`` without running a job. Unknown sizes are reported as very large."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return [
        int(leaves.apply(index).computeStats().sizeInBytes())
        for index in range(leaves.size())
    ]


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a one-process session may leave it unset."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not _LOCAL_MASTER_PATTERN.fullmatch(spark.sparkContext.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    checkpoint_dir = tempfile.mkdtemp(prefix="tenderloom-")
    spark.conf.set(CHECKPOINT_SETTING, checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return an unused path in a new subdirectory of the checkpoint directory, which is deleted when Spark exits."""
    scratch_dir = (
        f"{get_checkpoint_dir(spark).rstrip('/')}/tenderloom-{uuid.uuid4().hex}"
    )
    fs, hadoop_path = _resolve_hadoop_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    _scoped_folders.get([]).append(scratch_dir)
    return f"{scratch_dir}/{label}"


def new_report_path(spark: SparkSession, label: str) -> str:
    """Return a unique default report path under the checkpoint directory. It persists after the session ends."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/reports/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch directories created within the block when it exits.

    Use for jobs that write their output inside the block, so a long-lived session does not accumulate their tables.
    """
    scratch_dirs: list[str] = []
    token = _scoped_folders.set(scratch_dirs)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for scratch_dir in scratch_dirs:
            fs, hadoop_path = _resolve_hadoop_path(spark, scratch_dir)
            fs.delete(hadoop_path, True)


def next_run_path(spark: SparkSession, directory: str, prefix: str = "run") -> str:
    """Return the next unused ``<prefix>-<n>`` path in ``directory``, for reports retained from every run."""
    run_numbers = [
        int(name.removeprefix(f"{prefix}-"))
        for name in list_names(spark, directory)
        if name.startswith(f"{prefix}-")
    ]
    return f"{directory}/{prefix}-{max(run_numbers, default=0) + 1}"


def store(df: DataFrame, path: str, **options: object) -> DataFrame:
    """Write ``df`` as a new Parquet table and read it back. Fails if ``path`` exists."""
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(
    df: DataFrame, label: str, *, long_rows: bool = False, **options: object
) -> DataFrame:
    """Materialize ``df`` as Parquet so that it is computed once for multiple consumers.

    Writing to the checkpoint directory survives executor loss, truncates the lineage of iterative
    jobs, and gives later reads column pruning and accurate size statistics for join planning. Set ``long_rows``
    to write small row groups, limiting reader memory for large rows. ``options`` are passed to the Parquet writer.
    """
    return store(
        df,
        new_scratch_path(df.sparkSession, label),
        **(_SMALL_ROW_GROUP_OPTIONS if long_rows else {}),
        **options,
    )


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager in which each write deletes its shuffle files as soon as it completes."""
    return session_settings(spark, _SHUFFLE_CLEANUP_SETTINGS)


class IterationCheckpoints:
    """Checkpoints for an iterative job. Only the latest is retained on disk."""

    def __init__(self, label: str):
        self._label, self._path = label, None

    def advance(self, df: DataFrame) -> DataFrame:
        """Checkpoint ``df`` like :func:`materialize`, then delete its shuffle files and the previous checkpoint."""
        spark, previous_path = df.sparkSession, self._path
        self._path = new_scratch_path(spark, self._label)
        with eager_shuffle_cleanup(spark):
            checkpoint_df = store(df, self._path)
        if previous_path:
            fs, hadoop_path = _resolve_hadoop_path(spark, previous_path)
            fs.delete(hadoop_path, True)
        return checkpoint_df
