"""File operations on any file system supported by the Hadoop FileSystem API."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def list_input_paths(df: DataFrame) -> DataFrame:
    """Return the `object_path` of every input file of `df`, including empty files. The paths stay in the JVM."""
    spark = df.sparkSession
    jvm = spark.sparkContext._gateway.jvm
    paths = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    paths_dataset = spark._jsparkSession.createDataset(
        paths, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(paths_dataset.toDF(), spark).toDF("object_path")


class Files:
    """Lists and moves files and writes markers. Only deletes its own temporary directories."""

    def __init__(self, spark: SparkSession) -> None:
        self._gateway = spark.sparkContext._gateway
        self._hadoop = self._gateway.jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at `path`."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def address(self, path: str) -> str:
        """Return the fully qualified path, including its file system scheme."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def overlap(self, first: str, second: str) -> bool:
        """Return whether two paths are equal or one is nested under the other."""
        shorter, longer = sorted(
            (f"{self.address(path)}/" for path in (first, second)), key=len
        )
        return longer.startswith(shorter)

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)

    @contextmanager
    def temporary_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Create a uniquely named directory under `parent` and delete it when the `with` block exits."""
        path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        fs, temp_dir = self._locate(path)
        fs.mkdirs(temp_dir)
        try:
            yield path
        finally:
            fs.delete(temp_dir, True)

    def touch(self, path: str) -> None:
        """Create an empty marker file."""
        fs, hadoop_path = self._locate(path)
        fs.create(hadoop_path, True).close()

    def write(self, path: str, content: bytes) -> None:
        """Create a small file."""
        fs, hadoop_path = self._locate(path)
        stream = fs.create(hadoop_path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def find(self, directory: str, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to `directory`."""
        fs, glob_path = self._locate(f"{directory}/{pattern}")
        depth = pattern.count("/") + 1
        paths = (
            status.getPath().toString() for status in fs.globStatus(glob_path) or ()
        )
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def holds_others(self, directory: str, pattern: str) -> bool:
        """Return whether `directory` contains non-hidden entries that do not match a glob pattern."""
        resolved_globs = (
            self._locate(f"{directory}/{glob}") for glob in ("[!_.]*", pattern)
        )
        visible_count, matching_count = (
            len(fs.globStatus(glob_path) or ()) for fs, glob_path in resolved_globs
        )
        return visible_count > matching_count

    def move(self, source: str, target: str) -> None:
        """Move a file or directory to `target`, overwriting any existing file in a single rename."""
        fs, source_path = self._locate(source)
        target_path = self._path(target)
        if fs.exists(target_path):
            rename_enum = getattr(self._hadoop, "Options$Rename")
            options = self._gateway.new_array(rename_enum, 1)
            options[0] = rename_enum.OVERWRITE
            context = self._hadoop.FileContext.getFileContext(fs.getUri(), self._conf)
            context.rename(source_path, target_path, options)
        elif not (
            fs.mkdirs(target_path.getParent()) and fs.rename(source_path, target_path)
        ):
            raise OSError(f"could not move {source} to {target}")
