"""File metadata operations using the same Hadoop file systems as Spark's readers and writers."""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from datetime import datetime, timezone

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"
SUPERSEDED_DIR = "_superseded"
_FILESYSTEM_CONF_PATTERN = r"^(fs|dfs|hadoop\.security)\."


def get_filesystem_conf(spark: SparkSession) -> dict[str, str]:
    """Return the session's Hadoop file system config: endpoints, credentials and name services."""
    conf = (
        spark._jsparkSession.sessionState()
        .newHadoopConf()
        .getValByRegex(_FILESYSTEM_CONF_PATTERN)
    )
    mapper = spark.sparkContext._jvm.com.fasterxml.jackson.databind.ObjectMapper()
    return json.loads(mapper.writeValueAsString(conf))


@contextmanager
def replacement_for(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging path that replaces ``folder`` when the ``with`` block succeeds.

    If the block fails, ``folder`` is unchanged. Replaced contents are archived; see :meth:`FileSystemClient.vacate`.
    """
    fs, (parent, _, name) = FileSystemClient(spark, folder), folder.rpartition("/")
    with fs.temporary_folder(parent) as staging_dir:
        yield f"{staging_dir}/{name}"
        fs.move(f"{staging_dir}/{name}", fs.vacate(folder))


class FileSystemClient:
    """Client for the Hadoop file system that contains ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop
        self._gateway = spark.sparkContext._gateway
        self._path = self._hadoop.fs.Path
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._path(location).getFileSystem(self._configuration)

    def uri(self, path: str) -> str:
        """Qualify ``path`` with its scheme and authority so it resolves identically on every machine."""
        return self._system.makeQualified(self._path(path)).toString()

    def physical_uri(self, path: str) -> str:
        """Like :meth:`uri`, but also resolve ViewFS mount points, which requires ``path`` to exist."""
        if not self.uri(path).startswith("viewfs:"):
            return self.uri(path)
        return self._system.resolvePath(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_committed(self, folder: str) -> bool:
        """Return whether ``folder`` has the ``_SUCCESS`` marker of a completed Spark write."""
        return self.exists(f"{folder}/{SUCCESS_MARKER}")

    def glob(self, pattern: str) -> list[str]:
        return sorted(
            status.getPath().toString()
            for status in self._system.globStatus(self._path(pattern)) or []
        )

    def fingerprint(self, pattern: str) -> str:
        """Hash the path, size and modification time of each file or directory matching ``pattern``."""
        digest = hashlib.sha256()
        for status in self._system.globStatus(self._path(pattern)) or []:
            size = self._system.getContentSummary(status.getPath()).getLength()
            digest.update(
                f"{status.getPath()} {size} {status.getModificationTime()}\n".encode()
            )
        return digest.hexdigest()

    def names_in(self, folder: str) -> list[str]:
        """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._system.listStatus(self._path(folder))
        )

    def make_folder(self, folder: str) -> None:
        self._system.mkdirs(self._path(folder))

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Yield a new, randomly named directory under ``parent`` and delete it on exit."""
        folder = f"{parent}/temporary-{uuid.uuid4().hex}"
        self.make_folder(folder)
        try:
            yield folder
        finally:
            self._system.delete(self._path(folder), True)

    def move(self, source: str, target: str) -> None:
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def vacate(self, folder: str) -> str:
        """Archive ``folder`` if it exists and return its original path for reuse.

        Existing data moves to a timestamped directory under a sibling ``_superseded``, which Spark's readers skip.
        It is never deleted, so a wrong output path causes no data loss and previous results can be restored.
        """
        if self.exists(folder):
            parent, _, name = folder.rpartition("/")
            backup = f"{parent}/{SUPERSEDED_DIR}/{datetime.now(timezone.utc):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:8]}"
            self.make_folder(backup)
            self.move(folder, f"{backup}/{name}")
        return folder

    def replace(self, source: str, target: str) -> None:
        """Move a file to ``target``, overwriting it atomically where the file system supports it."""
        if not self.exists(target):
            self.move(source, target)
            return
        rename_enum = getattr(self._hadoop.fs, "Options$Rename")
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        source_path, target_path = (
            self._path(self.physical_uri(path)) for path in (source, target)
        )
        context = self._hadoop.fs.FileContext.getFileContext(
            target_path.toUri(), self._configuration
        )
        context.rename(source_path, target_path, options)

    def read_text(self, path: str) -> str:
        with closing(self._system.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, path: str, text: str) -> None:
        """Atomically create or overwrite a small text file."""
        with closing(self._system.create(self._path(f"{path}.pending"))) as stream:
            stream.write(bytearray(text.encode()))
        self.replace(f"{path}.pending", path)
