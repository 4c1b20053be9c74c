"""File and directory helpers for any Hadoop-compatible file system that Spark can access."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing

from pyspark.sql import SparkSession

HIDDEN_FILE_PREFIXES = ("_", ".")


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def list_directory(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in ``directory`` (non-recursive), or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def find_hidden_files(spark: SparkSession, directory: str) -> Iterator[str]:
    """Yield non-empty files that Spark skips because their name or a parent directory's starts with ``_`` or ``.``."""
    fs, hadoop_path = _resolve_path(spark, directory)
    statuses_to_paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths
    to_scala_seq = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray
    pending = [(hadoop_path, False)] if fs.exists(hadoop_path) else []
    while pending:
        hadoop_path, in_hidden_dir = pending.pop()
        statuses = fs.listStatus(hadoop_path)
        if (
            not in_hidden_dir
            and fs.getContentSummary(hadoop_path).getDirectoryCount() == 1
        ):
            # Each FileStatus access is a JVM round trip, so fetch the paths of a leaf directory in one batch.
            paths = to_scala_seq(statuses_to_paths(statuses)).mkString("\0").split("\0")
            statuses = [
                statuses[i]
                for i, path in enumerate(paths)
                if path.rpartition("/")[2].startswith(HIDDEN_FILE_PREFIXES)
            ]
        for status in statuses:
            path = status.getPath()
            is_hidden = in_hidden_dir or path.getName().startswith(HIDDEN_FILE_PREFIXES)
            if status.isDirectory():
                pending.append((path, is_hidden))
            elif is_hidden and status.getLen() > 0:
                yield path.toString()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.create(hadoop_path, False).close()


def replace_file(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target`` on the same file system, overwriting it atomically where supported."""
    (fs, source_path), (_, target_path) = _resolve_path(spark, source), _resolve_path(
        spark, target
    )
    if fs.exists(target_path):
        hadoop = spark._jvm.org.apache.hadoop.fs
        options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(
            source_path, target_path, options
        )
    elif not fs.rename(source_path, target_path):
        raise OSError(f"could not write {target}")


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy a small file from ``source`` to ``target``."""
    (fs, source_path), destination = _resolve_path(spark, source), _resolve_path(
        spark, target
    )
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        fs, source_path, *destination, False, fs.getConf()
    )


def create_temp_dir(spark: SparkSession, directory: str) -> None:
    """Create a directory that is deleted when the application exits, failing if it already exists."""
    fs, hadoop_path = _resolve_path(spark, directory)
    if fs.exists(hadoop_path):
        raise FileExistsError(directory)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


def remove_temp_dir(spark: SparkSession, directory: str) -> None:
    """Delete a directory early if this application created it with :func:`create_temp_dir`; otherwise do nothing."""
    fs, hadoop_path = _resolve_path(spark, directory)
    if fs.cancelDeleteOnExit(hadoop_path):
        fs.delete(hadoop_path, True)


def change_file_extension(
    spark: SparkSession, directory: str, old_suffix: str, new_suffix: str
) -> None:
    """Rename Spark's output files in ``directory`` so their extension matches their actual format."""
    stems = [
        f"{directory}/{name.removesuffix(old_suffix)}"
        for name in list_directory(spark, directory)
        if name.endswith(old_suffix)
    ]
    with ThreadPoolExecutor() as pool:
        list(
            pool.map(
                lambda stem: replace_file(spark, stem + old_suffix, stem + new_suffix),
                stems,
            )
        )
