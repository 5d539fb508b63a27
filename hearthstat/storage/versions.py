"""Atomic output replacement using versioned directories.

Each write goes to a new numbered subdirectory and becomes visible once its commit marker exists.
An interrupted job leaves a directory without a marker, which readers ignore. Old versions are
never deleted automatically, so active readers are unaffected by new writes. Each output supports
only one writer at a time.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from posixpath import basename

from pyspark.sql import SparkSession

from hearthstat.storage.files import Folder

COMMIT_MARKER = "_COMMITTED"
FULL = "full"

_VERSION_NAME_PATTERN = re.compile(
    r"v(?P<number>\d+)-(?P<kind>[a-z]+)(?:-(?P<label>[\w.-]+))?"
)


@dataclass(frozen=True, order=True)
class Version:
    """A committed write. ``label`` is an optional idempotency key identifying the unit of work."""

    number: int
    kind: str
    label: str | None
    path: str


class VersionedFolder:
    """The versions of an output, as of when this instance was created or last committed.

    The directory is listed once, on construction. Commit markers are checked lazily, so finding
    the latest version or a label needs no extra file system calls as versions accumulate.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._begun = sorted(
            Version(
                int(m["number"]), m["kind"], m["label"], self._folder.path_of(m.string)
            )
            for m in map(_VERSION_NAME_PATTERN.fullmatch, self._folder.names())
            if m
        )
        self._latest = next(filter(self._is_committed, reversed(self._begun)), None)

    @property
    def versions(self) -> list[Version]:
        """All committed versions, oldest first."""
        return list(filter(self._is_committed, self._begun))

    def exists(self) -> bool:
        return self._latest is not None

    def latest(self) -> Version:
        if self._latest is None:
            raise FileNotFoundError(
                f"Nothing has been committed to {self._folder.path}."
            )
        return self._latest

    def commit(
        self,
        write_fn: Callable[[str], None],
        kind: str = FULL,
        label: str | None = None,
    ) -> Version:
        """Call ``write_fn`` with a new directory path, then commit it as the latest version.

        Labeled commits are idempotent: if a committed version already has the label, it is
        returned and nothing is written.
        """
        for version in self._begun:
            if (
                label is not None
                and version.label == label
                and self._is_committed(version)
            ):
                return version
        number = self._begun[-1].number + 1 if self._begun else 1
        name = f"v{number:06d}-{kind}" + ("" if label is None else f"-{label}")
        if not _VERSION_NAME_PATTERN.fullmatch(name):
            raise ValueError(
                f"A label may hold only letters, digits and _ . -, not {label!r}."
            )
        version = Version(number, kind, label, self._folder.path_of(name))
        self._begun.append(version)
        write_fn(version.path)
        self._folder.write_text(f"{name}/{COMMIT_MARKER}", "")
        self._latest = version
        return version

    def _is_committed(self, version: Version) -> bool:
        return self._folder.has(f"{basename(version.path)}/{COMMIT_MARKER}")
