"""A commit log of which tables store each layer, so jobs can find the output of earlier jobs."""

import json
import uuid
from collections.abc import Iterable
from dataclasses import asdict, dataclass

from hectagrid.sources.files import Folder

JOURNAL = "journal"


@dataclass(frozen=True)
class Lineage:
    """The inputs that a stored layer was derived from.

    ``version`` is the version of the edited features that its pieces reflect: 0 for the study's
    original features, None for a layer from another source. ``rules`` is a digest of the model's
    rules, set only if the layer's scores exactly match what those rules produce for that version.
    """

    version: int | None = None
    rules: str | None = None


UNEDITED = Lineage(version=0)
# Older than any real version, which forces a refresh to recompute the whole layer's overlay.
MIXED_VERSIONS = Lineage(version=-1)


@dataclass(frozen=True)
class JournalEntry:
    """A committed write of one layer or category (the ``owner``) to tables in a family."""

    family: str
    owner: str
    tables: list[str]
    basis: Lineage


class Journal:
    """An ordered log with one small JSON file per write. Append-only, so jobs cannot conflict."""

    def __init__(self, folder: Folder) -> None:
        self._folder = folder
        self._loaded: dict[str, list[JournalEntry]] = {}

    def record(self, entries: Iterable[JournalEntry]) -> None:
        """Append entries to the journal. Call this only after the writes have completed."""
        name = f"{len(self._files()):010d}-{uuid.uuid4().hex}.json"
        self._folder.write_text(
            f"{JOURNAL}/{name}", json.dumps([*map(asdict, entries)])
        )

    def entries(self, *families: str) -> list[JournalEntry]:
        """Return all entries for the given families, oldest first."""
        all_entries = (entry for name in self._files() for entry in self._load(name))
        return [entry for entry in all_entries if entry.family in families]

    def latest(self, *families: str) -> dict[str, JournalEntry]:
        """Return the latest entry for each owner across the given families."""
        return {entry.owner: entry for entry in self.entries(*families)}

    def _files(self) -> list[str]:
        return [name for name in self._folder.names(JOURNAL) if name.endswith(".json")]

    def _load(self, name: str) -> list[JournalEntry]:
        if name not in self._loaded:
            records = json.loads(self._folder.read_text(f"{JOURNAL}/{name}"))
            self._loaded[name] = [
                JournalEntry(**r | {"basis": Lineage(**r["basis"])}) for r in records
            ]
        return self._loaded[name]
