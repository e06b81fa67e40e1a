"""Lightweight metadata operations on any Hadoop-compatible file system."""

import re
import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class FileSystemClient:
    """Client for individual files and directories. Table data always goes through Spark."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._settings = spark._jsc.hadoopConfiguration()
        self._path = self._java("org.apache.hadoop.fs.Path")

    def _java(self, class_name: str):
        return getattr(self._jvm, class_name)

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        """Check whether a file or directory exists."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def make_folder(self, path: str) -> None:
        """Create a directory if it doesn't exist."""
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)

    def matches(self, pattern: str) -> list[str]:
        """List the paths that match a glob pattern."""
        fs, hadoop_path = self._locate(pattern)
        return [
            status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
        ]

    def last_match(self, pattern: str) -> str | None:
        """Return the last path in sort order that matches a glob pattern, if any."""
        fs, hadoop_path = self._locate(pattern)
        statuses = fs.globStatus(hadoop_path)
        return statuses[len(statuses) - 1].getPath().toString() if statuses else None

    def first_line(self, path: str) -> str | None:
        """Return the first line of a possibly compressed UTF-8 file, or None if it is empty."""
        fs, hadoop_path = self._locate(path)
        codec_factory = self._java(
            "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )(self._settings)
        codec = codec_factory.getCodec(hadoop_path)
        with closing(fs.open(hadoop_path)) as raw_stream:
            stream = codec.createInputStream(raw_stream) if codec else raw_stream
            reader = self._java("java.io.InputStreamReader")(stream, "UTF-8")
            return self._java("java.io.BufferedReader")(reader).readLine()

    def publish(self, path: str, text: str) -> None:
        """Create a file atomically, so readers never see a partial write."""
        fs, hadoop_path = self._locate(path)
        _, temp_path = self._locate(f"{path}.{uuid.uuid4().hex}.draft")
        with closing(fs.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
            raise FileExistsError(path)

    def latest_note(self, log_dir: str) -> str | None:
        """Return the latest entry in a metadata log directory, if any."""
        latest_path = self.last_match(f"{escape_glob_path(log_dir)}/*.txt")
        return latest_path and self.first_line(latest_path)

    def add_note(self, log_dir: str, line: str) -> None:
        """Append a metadata log entry that supersedes earlier entries without modifying them."""
        latest_path = self.last_match(f"{escape_glob_path(log_dir)}/*.txt")
        version = (
            1 + int(latest_path.rpartition("/")[2].removesuffix(".txt"))
            if latest_path
            else 1
        )
        self.publish(f"{log_dir}/{version:010d}.txt", line)

    def remove(self, path: str) -> None:
        """Recursively delete a directory. Use only on directories that the caller created."""
        fs, hadoop_path = self._locate(path)
        fs.delete(hadoop_path, True)


def escape_glob_path(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)
