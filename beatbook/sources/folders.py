"""File operations that Spark's readers and writers lack, for any Hadoop file system."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class FolderManager:
    """Hadoop FileSystem wrapper whose cleanup is limited to the paths it reserved."""

    def __init__(self, spark: SparkSession):
        self._gateway = spark.sparkContext._gateway
        self._hadoop = self._gateway.jvm.org.apache.hadoop.fs
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._own: set[str] = set()

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at the path."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        """Return whether the path is a single file."""
        fs, hadoop_path = self._locate(path)
        return fs.isFile(hadoop_path)

    def size(self, path: str) -> int:
        """Return the total size in bytes of all files under the path."""
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def names(self, folder: str) -> list[str]:
        """Return a folder's sorted, non-hidden entry names, or an empty list if it is missing."""
        fs, hadoop_path = self._locate(folder)
        if not fs.exists(hadoop_path):
            return []
        entries = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
        return sorted(name for name in entries if not name.startswith(("_", ".")))

    def require_absent(self, *paths: str) -> None:
        """Raise ``FileExistsError`` if any output path exists, so that a job can fail fast."""
        for path in paths:
            if self.exists(path):
                raise FileExistsError(f"output already exists: {path}")

    def concatenate(self, sources: list[str], target: str) -> None:
        """Concatenate the source files, in order, into a new file by streaming their bytes."""
        fs, target_path = self._locate(target)
        copy_bytes = self._gateway.jvm.org.apache.hadoop.io.IOUtils.copyBytes
        with closing(fs.create(target_path, False)) as output_stream:
            for source in sources:
                with closing(fs.open(self._hadoop.Path(source))) as input_stream:
                    copy_bytes(input_stream, output_stream, self._settings, False)

    def move_into_place(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, overwriting any existing file. Atomic on HDFS."""
        _, source_path = self._locate(source)
        fs, target_path = self._locate(target)
        if not fs.exists(target_path):
            if not fs.rename(source_path, target_path):
                raise OSError(f"could not rename {source} to {target}")
            return
        rename_enum = getattr(self._hadoop, "Options$Rename")
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context = self._hadoop.FileContext.getFileContext(fs.getUri(), self._settings)
        context.rename(source_path, target_path, options)

    def reserve(self, prefix: str) -> str:
        """Return a unique path starting with ``prefix``, which :meth:`release` can delete later."""
        path = f"{prefix}{uuid.uuid4().hex}"
        self._own.add(path)
        return path

    def release(self, path: str) -> None:
        """Delete a path if this instance reserved it; otherwise do nothing."""
        if path in self._own:
            fs, hadoop_path = self._locate(path)
            fs.delete(hadoop_path, True)
            self._own.remove(path)

    def release_all(self) -> None:
        """Delete every path that this instance reserved."""
        for path in list(self._own):
            self.release(path)

    def _locate(self, path: str):
        hadoop_path = self._hadoop.Path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path
