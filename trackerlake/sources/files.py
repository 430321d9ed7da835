"""File operations that the DataFrame API lacks, for any file system Spark can access."""

import uuid

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_completed_folders(spark: SparkSession, parent: str) -> list[str]:
    """Return the names of the folders directly under ``parent`` that contain a ``_SUCCESS`` marker."""
    file_system, pattern = _get_fs_and_path(spark, f"{parent}/*/_SUCCESS")
    return [
        marker.getPath().getParent().getName()
        for marker in file_system.globStatus(pattern) or []
    ]


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, which must not already exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def replace_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or replace a small UTF-8 file at exactly ``path``. Readers never see a partial write."""
    temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    write_text(spark, temp_path, text)
    (_, source), (file_system, target) = _get_fs_and_path(
        spark, temp_path
    ), _get_fs_and_path(spark, path)
    hadoop = spark._jvm.org.apache.hadoop.fs
    overwrite = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    overwrite[0] = hadoop.Options.Rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(
        file_system.getUri(), file_system.getConf()
    )
    context.rename(source, target, overwrite)


class TemporaryFolder:
    """A new folder under ``parent`` with an unused ``path`` inside. Deleted when Spark exits, if not earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        folder = f"{parent.rstrip('/')}/trackerlake-{uuid.uuid4().hex}"
        self.path = f"{folder}/data"
        self._file_system, self._location = _get_fs_and_path(spark, folder)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the temporary folder, leaving its parent in place."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
