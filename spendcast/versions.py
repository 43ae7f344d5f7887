"""Numbered versions of something stored in files, of which readers always see one whole.

A version is a small JSON file in a folder of its own, written under a hidden name and renamed into
place. So a reader finds the old version or the new one, never a part, and a writer that fails
changes nothing. The JSON names the data files or folders, which are written before.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession


def place_file(spark: SparkSession, path: str, text: str) -> None:
    """Store ``text`` as the new file ``path``, of which readers see the whole or nothing."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())
    hidden = spark._jvm.org.apache.hadoop.fs.Path(place.getParent(), f".{uuid.uuid4().hex}")
    out = files.create(hidden)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if files.exists(place) or not files.rename(hidden, place):
        files.delete(hidden, False)
        raise FileExistsError(f"{path} exists")


def files_under(spark: SparkSession, folder: str) -> list[str]:
    """Paths of the files in ``folder`` and its subfolders, but for hidden ones; none if it is missing."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    found = []
    if files.exists(path):
        listed = files.listFiles(path, True)
        while listed.hasNext():
            file = listed.next().getPath()
            if not file.getName().startswith(("_", ".")):
                found.append(file.toString())
    return sorted(found)


class VersionLog:
    """The versions in ``folder``, which can be in any store that Spark reads."""

    def __init__(self, spark: SparkSession, folder: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self.folder = self._path(folder)
        self._files = self.folder.getFileSystem(spark._jsc.hadoopConfiguration())
        self._spark = spark

    def numbers(self) -> list[int]:
        """Numbers of all versions, in order."""
        if not self._files.exists(self.folder):
            return []
        names = [x.getPath().getName() for x in self._files.listStatus(self.folder)]
        return sorted(int(x.removesuffix(".json")) for x in names
                      if x.endswith(".json") and not x.startswith("."))

    def get(self, number: int) -> dict:
        path = self._path(self.folder, f"{number}.json").toString()
        return json.loads(self._spark.read.text(path, wholetext=True).first()[0])

    def latest(self) -> dict | None:
        """The newest version, or None if there is none."""
        numbers = self.numbers()
        return self.get(numbers[-1]) if numbers else None

    def publish(self, content: dict) -> int:
        """Make ``content`` the newest version. Fails if another writer took its number meanwhile."""
        number = max(self.numbers(), default=0) + 1
        self.put(number, content)
        return number

    def put(self, number: int, content: dict) -> None:
        """Store ``content`` under a number that is still free."""
        place_file(self._spark, self._path(self.folder, f"{number}.json").toString(),
                   json.dumps(content))
