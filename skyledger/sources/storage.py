"""Access files from Spark tasks using the endpoints and credentials in the session's Hadoop configuration."""

import posixpath
import sys
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from urllib.parse import quote, unquote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import SparkSession

# Serialize this module's code with each task, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_HADOOP_PREFIX = "spark.hadoop."

# Maps Hadoop S3A settings to Arrow S3FileSystem options.
_S3_OPTIONS = {
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
    "assumed.role.arn": "role_arn",
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
}


class Storage:
    """Byte-level file access by Hadoop URI. Built from a session and serializable for use in tasks."""

    def __init__(self, settings: Mapping[str, str] | None = None):
        self.settings = dict(settings or {})

    @classmethod
    def of(cls, spark: SparkSession) -> "Storage":
        """Access with the session's ``spark.hadoop.*`` settings."""
        settings = spark.sparkContext.getConf().getAll()
        return cls(
            {
                key.removeprefix(_HADOOP_PREFIX): value
                for key, value in settings
                if key.startswith(_HADOOP_PREFIX)
            }
        )

    def locate(self, uri: str) -> tuple[fs.FileSystem, str]:
        """Resolve a Hadoop URI, which is not percent-encoded, to an Arrow file system and a path within it."""
        parsed_uri = urlsplit(quote(uri, safe=":/@"))
        path = unquote(parsed_uri.path)
        if parsed_uri.scheme in ("", "file"):
            return fs.LocalFileSystem(use_mmap=True), path
        if parsed_uri.scheme in ("s3", "s3a"):
            return (
                fs.S3FileSystem(**self.s3_options(parsed_uri.netloc)),
                parsed_uri.netloc + path,
            )
        if parsed_uri.scheme in ("hdfs", "viewfs"):
            host = (
                f"{parsed_uri.scheme}://{parsed_uri.hostname}"
                if parsed_uri.hostname
                else "default"
            )
            return (
                fs.HadoopFileSystem(
                    host, parsed_uri.port or 0, extra_conf=self.settings
                ),
                path,
            )
        return fs.FileSystem.from_uri(parsed_uri.geturl())

    def s3_options(self, bucket: str) -> dict[str, str]:
        """Return the Arrow S3 options for a bucket. As in Hadoop, per-bucket settings override global ones."""
        return {
            option: self.settings[prefix + key]
            for prefix in ("fs.s3a.", f"fs.s3a.bucket.{bucket}.")
            for key, option in _S3_OPTIONS.items()
            if prefix + key in self.settings
        }

    def is_file(self, uri: str) -> bool:
        """Return whether a file exists at the URI."""
        file_system, path = self.locate(uri)
        return file_system.get_file_info(path).is_file

    def open(self, uri: str) -> pa.NativeFile:
        """Open a file for random-access reads. Local files are memory-mapped."""
        file_system, path = self.locate(uri)
        return file_system.open_input_file(path)

    @contextmanager
    def create(self, uri: str) -> Iterator[pa.NativeFile]:
        """Open a file for an atomic write, using a hidden temporary file that is renamed on successful exit."""
        file_system, path = self.locate(uri)
        folder, name = posixpath.split(path)
        temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}.partial"
        file_system.create_dir(folder)
        target = file_system.open_output_stream(temp_path, compression=None)
        try:
            with target:
                yield target
        except Exception:
            file_system.delete_file(temp_path)
            raise
        file_system.move(temp_path, path)
