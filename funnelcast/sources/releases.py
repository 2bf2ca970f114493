"""Versioned outputs that are published atomically, so readers never see a partial write.

Each release is written to a new folder and is immutable. It is committed by renaming a manifest that lists it into
``manifests``, where the highest-numbered manifest is the current one. A failure before that rename leaves the current
release unchanged. Concurrent writers to the same folder are not supported.

An incremental release carries over unchanged subfolders from the previous release. The manifest references them
instead of copying them, so the cost of publishing depends only on the changed data.

A writer deletes only its own files. ``unlisted`` reports orphaned folders from earlier runs so that the storage owner
can clean them up.
"""

import logging
import re
import uuid
from collections.abc import Callable, Iterable
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from funnelcast.errors import MissingInputError, SettingsError
from funnelcast.sources import files

log = logging.getLogger(__name__)

_MANIFEST_PATTERN = re.compile(r"\d{8}\.json")
_MAX_OUTPUT_DEPTH = 4


class Release(NamedTuple):
    """A published version of an output. ``name`` identifies the run that wrote it, and ``notes`` holds its metadata.

    Its data consists of the folder at ``path`` plus the ``carried`` subfolders of earlier releases.
    """

    number: int
    name: str
    path: str
    notes: dict[str, Any]
    carried: tuple[str, ...] = ()

    def respelled(self, transform_path: Callable[[str], str]) -> "Release":
        """Return a copy of the release with ``transform_path`` applied to every path."""
        return self._replace(
            path=transform_path(self.path),
            carried=tuple(map(transform_path, self.carried)),
        )


class Releases:
    """Manages the numbered releases in a folder. Each publish retains the latest ``keep`` releases for readers."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        description: str = "the release",
        keep: int = 2,
    ) -> None:
        if keep < 1:
            raise SettingsError("at least one release must be kept")
        self.spark = spark
        self.folder = folder
        self.what = description
        self.keep = keep
        self._own: dict[int, str] = {}

    def kept(self) -> list[Release]:
        """Return the retained releases, oldest first."""
        manifests = list(
            filter(
                _MANIFEST_PATTERN.fullmatch,
                files.children(self.spark, f"{self.folder}/manifests"),
            )
        )
        if not manifests:
            return []
        entries = files.read_json(
            self.spark, f"{self.folder}/manifests/{manifests[-1]}", self.what
        )
        return [
            Release(**entry).respelled(lambda path: f"{self.folder}/{path}")
            for entry in entries
        ]

    def current(self) -> Release | None:
        """Return the latest release, or None if nothing has been published."""
        return next(reversed(self.kept()), None)

    def get(self, number: int | None = None) -> Release:
        """Return a retained release by number, defaulting to the latest. Raise ``MissingInputError`` if not found."""
        matches = [
            release for release in self.kept() if number in (None, release.number)
        ]
        if not matches:
            description = (
                self.what if number is None else f"release {number} of {self.what}"
            )
            raise MissingInputError(f"{description} not found at {self.folder}")
        return matches[-1]

    def publish(
        self,
        write: Callable[[str], dict[str, Any] | None],
        name: str | None = None,
        carry: Callable[[Release, Release], Iterable[str]] | None = None,
    ) -> Release:
        """Write and commit a new release. ``write`` populates the given folder and returns the release metadata.

        If a retained release already has this ``name``, return it instead, which makes retries idempotent.
        ``carry`` receives the current and new releases and returns the current release's subfolders to carry over.
        """
        retained, attempt_id = self.kept(), uuid.uuid4().hex[:12]
        if published := [release for release in retained if release.name == name]:
            return published[-1]
        number = retained[-1].number + 1 if retained else 1
        path = f"{self.folder}/release-{number:08d}-{attempt_id}"
        try:
            release = Release(number, name or attempt_id, path, write(path) or {})
            if carry and retained:
                release = release._replace(carried=tuple(carry(retained[-1], release)))
            retained = [*retained, release][-self.keep :]
            entries = [entry.respelled(self._within)._asdict() for entry in retained]
            files.write_json(self.spark, f"{path}/_manifest.json", entries)
        except Exception:
            files.remove_own(self.spark, path)
            raise
        if not files.rename_to_new(
            self.spark, f"{path}/_manifest.json", self._manifest(number)
        ):
            raise SettingsError(
                f"another run published release {number} in {self.folder} first"
            )
        log.info("published %s in %s", self.what, path)
        self._own[number] = path
        self._tidy(retained)
        return release

    def unlisted(self) -> list[str]:
        """List orphaned folders from superseded releases and aborted attempts. Do not call during a publish."""
        return self._unlisted(self.kept())

    def _manifest(self, number: int) -> str:
        return f"{self.folder}/manifests/{number:08d}.json"

    def _within(self, path: str) -> str:
        return path.removeprefix(f"{self.folder}/")

    def _unlisted(self, retained: list[Release]) -> list[str]:
        names = (
            name
            for name in files.children(self.spark, self.folder)
            if name.startswith("release-")
        )
        referenced = {
            self._within(path).partition("/")[0]
            for release in retained
            for path in (release.path, *release.carried)
        }
        return [f"{self.folder}/{name}" for name in names if name not in referenced]

    def _tidy(self, retained: list[Release]) -> None:
        orphaned_paths = self._unlisted(retained)
        for number in [
            number for number, path in self._own.items() if path in orphaned_paths
        ]:
            orphaned_paths.remove(self._own[number])
            files.remove_own(self.spark, self._own.pop(number))
            files.remove_own(self.spark, self._manifest(number))
        if orphaned_paths:
            log.warning(
                "no reader can reach these folders of earlier runs, so they may go: %s",
                ", ".join(orphaned_paths),
            )


def find_released_outputs(spark: SparkSession, output_dir: str) -> dict[str, Releases]:
    """Find all versioned outputs under ``output_dir``, keyed by relative path."""
    patterns = (
        ["*"] * (depth + 1) + ["manifests"] for depth in range(_MAX_OUTPUT_DEPTH)
    )
    manifest_dirs = (
        path
        for pattern in patterns
        for path in files.glob_folders(spark, output_dir, pattern)
    )
    names = sorted(path.removesuffix("/manifests") for path in manifest_dirs)
    return {
        name: Releases(spark, f"{output_dir.rstrip('/')}/{name}", name)
        for name in names
    }
