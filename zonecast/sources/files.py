"""File system operations that the DataFrame API lacks, for any location that Spark can read."""

import contextlib
import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI, with the scheme and host that Spark would resolve."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.makeQualified(path).toUri().toString()


def get_local_path(spark: SparkSession, location: str) -> str | None:
    """Return the location as an OS path, or None if it is not on the local file system."""
    fs, path = _get_fs_and_path(spark, location)
    uri = fs.makeQualified(path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def exists(spark: SparkSession, location: str) -> bool:
    """Check whether a file or directory exists at the location."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Check whether the location exists and is a file."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.exists(path) and fs.getFileStatus(path).isFile()


def size_in_bytes(spark: SparkSession, location: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.getContentSummary(path).getLength()


def count_matches(spark: SparkSession, pattern: str) -> int:
    """Count the files and directories that match a glob pattern."""
    fs, path = _get_fs_and_path(spark, pattern)
    return len(fs.globStatus(path) or ())


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it doesn't exist."""
    fs, path = _get_fs_and_path(spark, directory)
    if not fs.exists(path):
        return []
    # Fetch all names from the JVM as one string to avoid several Py4J calls per entry.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(fs.listStatus(path))
    joined_paths = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
    return sorted(line.rpartition("/")[2] for line in joined_paths.splitlines())


def create_marker(spark: SparkSession, location: str) -> None:
    """Create an empty marker file, which appears atomically on every file system."""
    fs, path = _get_fs_and_path(spark, location)
    fs.create(path, False).close()


@contextlib.contextmanager
def marked_until_done(spark: SparkSession, marker: str) -> Iterator[None]:
    """Create an in-progress marker file on entry, and delete it only if the block succeeds."""
    fs, path = _get_fs_and_path(spark, marker)
    fs.create(path, True).close()
    yield
    fs.delete(path, False)


def create_temp_folder(
    spark: SparkSession, prefix: str
) -> tuple[str, Callable[[], None]]:
    """Create a uniquely named temporary directory that is deleted when the application exits.

    Returns the directory path and a cleanup function that deletes it earlier.
    """
    temp_dir = f"{prefix}-{uuid.uuid4().hex}"
    fs, path = _get_fs_and_path(spark, temp_dir)
    if fs.exists(path):
        raise FileExistsError(temp_dir)
    fs.mkdirs(path)
    fs.deleteOnExit(path)

    def cleanup() -> None:
        fs.delete(path, True)
        fs.cancelDeleteOnExit(path)

    return temp_dir, cleanup


def merge_part_files(
    spark: SparkSession,
    source_dir: str,
    target: str,
    header: str,
    separator: str,
    footer: str,
) -> None:
    """Concatenate a directory's part files into one file. Each record must end with `separator`.

    The bytes are streamed rather than loaded into memory. Output is written to a temporary file
    next to the target and then renamed, so that readers never see a partial file.
    """
    hadoop = spark._jvm.org.apache.hadoop
    hadoop_conf = spark._jsc.hadoopConfiguration()
    io_utils = spark._jvm.org.apache.commons.io.IOUtils
    source_fs, pattern = _get_fs_and_path(spark, f"{source_dir}/part-*")
    parts = list(source_fs.globStatus(pattern))
    remaining_bytes = max(
        sum(part.getLen() for part in parts) - len(separator.encode()), 0
    )

    target_fs, path = _get_fs_and_path(spark, target)
    # Skip the checksum sidecar file so that the target can be edited manually later.
    if target_fs.getUri().getScheme() == "file":
        target_fs = target_fs.getRawFileSystem()
    temp_path = path.suffix(f".{uuid.uuid4().hex}")
    with contextlib.closing(target_fs.create(temp_path, False)) as output_stream:
        output_stream.write(header.encode())
        for part in parts:
            with contextlib.closing(source_fs.open(part.getPath())) as input_stream:
                remaining_bytes -= io_utils.copyLarge(
                    input_stream, output_stream, 0, remaining_bytes
                )
        output_stream.write(footer.encode())

    rename_options = spark.sparkContext._gateway.new_array(hadoop.fs.Options.Rename, 1)
    rename_options[0] = hadoop.fs.Options.Rename.OVERWRITE
    file_context = hadoop.fs.FileContext.getFileContext(target_fs.getUri(), hadoop_conf)
    file_context.rename(temp_path, path, rename_options)
