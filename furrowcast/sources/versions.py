"""Versioned folder contents with a pointer to the current version.

Each version is fully written to its own subfolder before the pointer is updated. The pointer is the
latest complete file in a sequence of numbered manifests. Manifests are never rewritten or renamed,
so the pointer still refers to a complete version after a crash, even on object stores.
"""

import uuid
from dataclasses import dataclass
from itertools import count, takewhile
from typing import Any

from pyspark.sql import SparkSession

from furrowcast.sources.files import exists, join_path, read_json_or_none, write_json

# Name of the version stored directly in the root folder.
BASE = "base"


@dataclass(frozen=True)
class VersionedFolder:
    """Manages the versions under `root`. Supports a single writer and concurrent readers."""

    spark: SparkSession
    root: str

    def current(self) -> str:
        """Return the version that readers should use."""
        return self._pointer()["current"]

    def kept(self) -> list[str]:
        """Return the retained complete versions, oldest first."""
        return self._pointer()["kept"]

    def path(self, version: str) -> str:
        """Return the folder path of a version."""
        return (
            self.root if version == BASE else join_path(self.root, "versions", version)
        )

    def new_version(self) -> str:
        """Generate a version name that is unique even across interrupted writes."""
        return f"v{len(self._notes()) + 1}-{uuid.uuid4().hex[:12]}"

    def point_to(self, version: str, giving_up: str | None = None) -> None:
        """Make a complete version current, and permanently retire `giving_up` if provided."""
        retained = [
            name for name in dict.fromkeys([*self.kept(), version]) if name != giving_up
        ]
        write_json(
            self.spark,
            {"current": version, "kept": retained},
            self._note(len(self._notes())),
        )

    def _pointer(self) -> dict[str, Any]:
        manifests = (
            read_json_or_none(self.spark, path) for path in reversed(self._notes())
        )
        return next(filter(None, manifests), {"current": BASE, "kept": [BASE]})

    def _notes(self) -> list[str]:
        return [
            *takewhile(lambda path: exists(self.spark, path), map(self._note, count()))
        ]

    def _note(self, index: int) -> str:
        return join_path(self.root, "current", f"{index:06d}.json")
