"""Immutable, numbered version directories that are committed by writing a manifest."""

import json
import re

from pyspark.sql import SparkSession

from courtline.runtime.files import Folder

VERSION_COLUMN = "stored_version"
MANIFEST_FILE = "_manifest.json"
LATEST_POINTER = "_newest"


class Versions:
    """The versions of a table or model under one path. Concurrent writers are not supported.

    An interrupted write leaves a directory without a manifest, which readers ignore.
    Versions are never overwritten or deleted, so readers keep a consistent snapshot.
    A pointer to the latest version avoids a full directory listing.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def path(self, number: int) -> str:
        return f"{self._folder.path}/{VERSION_COLUMN}={number}"

    def next_number(self) -> int:
        return self._last_number() + 1

    def publish(self, number: int, manifest: dict) -> None:
        self._folder.write_text(
            f"{VERSION_COLUMN}={number}/{MANIFEST_FILE}", json.dumps(manifest)
        )
        self._folder.write_hint(LATEST_POINTER, f"{number}\n")

    def latest(self) -> tuple[int, dict] | None:
        """Return the number and manifest of the latest published version, if there is one."""
        for number in range(self._last_number(), 0, -1):
            manifest_path = f"{VERSION_COLUMN}={number}/{MANIFEST_FILE}"
            if self._folder.has(manifest_path):
                return number, json.loads(self._folder.read_text(manifest_path))
        return None

    def _last_number(self) -> int:
        """Return the highest version number in use. The pointer may be missing or stale after a crash."""
        if pointer := re.fullmatch(r"(\d+)\n", self._folder.read_hint(LATEST_POINTER)):
            number = int(pointer[1])
        else:
            matches = (
                re.fullmatch(rf"{VERSION_COLUMN}=(\d+)", name)
                for name in self._folder.names()
            )
            number = max((int(match[1]) for match in matches if match), default=0)
        while self._folder.has(f"{VERSION_COLUMN}={number + 1}"):
            number += 1
        return number
