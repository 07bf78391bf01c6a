"""Small numbered records that name what is current, kept beside the data on Spark's file system.

Data folders are written once and never changed. What a reader sees is decided
by the newest record alone, so a write becomes visible all at once, a stop
before the record leaves no trace for readers, and any later process can
replace what an earlier one wrote without deleting it.
"""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

from staffline.session import hadoop_path, read_text


class ConcurrentWrite(RuntimeError):
    """Another writer added a record since the current one was read."""


class Records:
    """The records of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def numbers(self) -> list[int]:
        fs, path = hadoop_path(self.spark, self.folder)
        if not fs.exists(path):
            return []
        names = [status.getPath().getName() for status in fs.listStatus(path)]
        return sorted(int(name.removesuffix(".json")) for name in names if name.removesuffix(".json").isdigit())

    def begin(self) -> None:
        """Mark the folder as kept here before the first write, so that a write that stops can be repeated."""
        if not self.numbers():
            fs, path = hadoop_path(self.spark, f"{self.folder}/{0:09d}.json")
            fs.create(path, True).close()

    def newest(self) -> tuple[int, dict | None]:
        """The number of the last record and the content of the last complete one (None if there is none)."""
        numbers = self.numbers()
        for number in reversed(numbers):
            text = read_text(self.spark, f"{self.folder}/{number:09d}.json")
            if text.endswith("\n"):  # a writer that stopped halfway leaves no line end
                return numbers[-1], json.loads(text)
        return (numbers[-1] if numbers else 0), None

    def add(self, record: dict, after: int) -> int:
        """Make ``record`` the current one; ``after`` is the number that it was derived from."""
        fs, path = hadoop_path(self.spark, f"{self.folder}/{after + 1:09d}.json")
        try:
            stream = fs.create(path, False)
        except Exception as exc:
            if "already exists" in str(exc):
                raise ConcurrentWrite(f"{self.folder}: record {after + 1} was written by someone else") from exc
            raise
        stream.write(bytearray((json.dumps(record) + "\n").encode()))
        stream.close()
        return after + 1
