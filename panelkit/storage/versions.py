"""Atomic publishing of versioned outputs, so that readers never see a partial write.

Every write reserves a new ``version=N`` subfolder and is committed once the next ``_state.M`` file lists it as an
active version. Only one writer can create that file, so concurrent commits are serialized without locking. Nothing is
overwritten, so an interrupted job can safely be rerun.
"""

import json
import logging
import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import count
from typing import Literal

from panelkit.errors import ConflictError, InvalidArgumentError, NotStoredError
from panelkit.storage.folders import Folder

log = logging.getLogger(__name__)

WriteMode = Literal["replace", "append", "upsert"]

# Each failed attempt means that another writer has committed.
MAX_ATTEMPTS = 100


@dataclass(frozen=True)
class Version:
    """A committed write, with its location, write mode and run label.

    ``level`` is the compaction level: the number of times its rows have been merged.
    """

    location: Folder
    number: int
    kind: WriteMode
    label: str
    level: int

    @property
    def folder(self) -> Folder:
        """The folder containing this version's files."""
        return self.location / f"version={self.number:09d}"


@contextmanager
def publish(
    location: Folder,
    kind: WriteMode = "replace",
    label: str = "",
    merging: Sequence[Version] = (),
    based_on: Sequence[Version] | None = None,
) -> Iterator[Folder]:
    """Yield a new version folder to write to, and commit it if the block exits without an error.

    The new version supersedes those in ``merging``. ``based_on`` is a snapshot of the active versions taken before the
    writer read the location. If a replacement or a write of the same kind has been committed since, this write raises
    ``ConflictError`` and has no effect. A replacement that passes ``based_on`` conflicts with any intervening write.
    """
    if not re.fullmatch(r"[\w-]*", label):
        raise InvalidArgumentError(
            f"A label may hold only letters, digits, '_' and '-': {label!r}"
        )

    def get_conflict_candidates(versions: Sequence[Version]) -> set[int]:
        return {
            other.number
            for other in versions
            if kind == "replace" or other.kind in (kind, "replace")
        }

    candidate_numbers = count(_get_max_sequence_number(location, "_claim") + 1)
    number = next(
        number
        for number in candidate_numbers
        if location.create_once(f"_claim.{number:09d}")
    )
    version = Version(
        location, number, kind, label, merging[0].level + 1 if merging else 0
    )
    yield version.folder
    while True:
        revision, active_versions = _read_latest_state(location)
        if based_on is not None and get_conflict_candidates(
            active_versions
        ) != get_conflict_candidates(based_on):
            raise ConflictError(
                f"Another writer has changed {location.path} in the meantime. Run the job again."
            )
        retained_versions = (
            []
            if kind == "replace"
            else [other for other in active_versions if other not in merging]
        )
        state = [
            [entry.number, entry.kind, entry.label, entry.level]
            for entry in (*retained_versions, version)
        ]
        if location.create_once(
            f"_state.{revision + 1:09d}", json.dumps(state).encode()
        ):
            return


def until_published[Result](
    location: Folder, attempt: Callable[[Sequence[Version]], Result]
) -> Result:
    """Call ``attempt`` with the active versions, retrying on write conflicts for up to ``MAX_ATTEMPTS`` attempts."""
    for _ in range(MAX_ATTEMPTS - 1):
        try:
            return attempt(list_active_versions(location))
        except ConflictError:
            log.info(
                "Another writer was first at %s, so the change is worked out again",
                location.path,
            )
    return attempt(list_active_versions(location))


def list_active_versions(location: Folder) -> list[Version]:
    """Return the latest committed replacement and the changes committed after it, oldest first."""
    _, active_versions = _read_latest_state(location)
    return active_versions


def get_current_folder(location: Folder, output_name: str) -> Folder:
    """Return the latest committed folder of a replace-only output. ``output_name`` is used in error messages."""
    versions = list_active_versions(location)
    if not versions:
        raise NotStoredError(
            f"No {output_name} stored at {location.path}. Run the job that writes it first."
        )
    return versions[-1].folder


def _read_latest_state(location: Folder) -> tuple[int, list[Version]]:
    revision = _get_max_sequence_number(location, "_state")
    entries = location.read_json(f"_state.{revision:09d}") if revision else []
    return revision, [Version(location, *entry) for entry in entries]


def _get_max_sequence_number(location: Folder, prefix: str) -> int:
    return max(
        (int(name.rpartition(".")[2]) for name in location.names(f"{prefix}.*")),
        default=0,
    )
