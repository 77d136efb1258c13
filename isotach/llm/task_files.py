"""Give executor tasks direct access to a directory that the session accesses through Hadoop.

Spark's readers cannot fetch a byte range, so tasks use PyArrow instead. PyArrow has no access to
the session's configuration, so resolved mount points and S3 options are passed to it explicitly.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from urllib.parse import quote

from pyarrow.fs import FileSystem, S3FileSystem
from pyspark.sql import SparkSession

from isotach.workspace import Folder

# Maps Hadoop config keys under ``fs.s3a`` to PyArrow option names.
_S3_OPTIONS = {
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
}
_S3_SCHEMES = ("s3", "s3a")


@dataclass(frozen=True)
class TaskDirectory:
    """A directory URI with mount points resolved, and its filesystem options."""

    uri: str
    options: dict[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def resolve(cls, spark: SparkSession, path: str) -> TaskDirectory:
        """Resolve an existing directory using the session's Hadoop configuration."""
        hadoop_conf = spark._jsc.hadoopConfiguration()
        return cls.configured(Folder(spark, path).resolved(), hadoop_conf.get)

    @classmethod
    def configured(
        cls, uri: str, get_conf: Callable[[str], str | None]
    ) -> TaskDirectory:
        """Build an instance from Hadoop settings. Per-bucket settings override global ones."""
        scheme, _, path = uri.partition("://")
        if scheme not in _S3_SCHEMES:
            return cls(uri)
        bucket = path.partition("/")[0]
        options = {
            option: get_conf(f"fs.s3a.bucket.{bucket}.{key}")
            or get_conf(f"fs.s3a.{key}")
            for key, option in _S3_OPTIONS.items()
        }
        return cls(uri, {option: value for option, value in options.items() if value})

    def open(self) -> tuple[FileSystem, str]:
        """Return the PyArrow filesystem and the directory's path within it."""
        scheme, _, path = self.uri.partition("://")
        if scheme in _S3_SCHEMES and self.options:
            return S3FileSystem(**self.options), path
        return FileSystem.from_uri(
            quote(self.uri.replace("s3a://", "s3://", 1), safe=":/@")
        )
