"""A write-ahead journal of the folders that a job creates in a store.

An entry is written before its folder is created, and removed once the folder is committed or
deleted. Any entries open at job startup therefore identify the unfinished writes of interrupted
runs, along with what each run intended to do.
"""

import json
from typing import Any, NamedTuple

from histomill.sources.files import Folder, ManagedFolder

_ENTRY_FILE = "entry.json"
_SETTLED_MARKER = "_SETTLED"


class JournalEntry(NamedTuple):
    """A record of a folder's `kind`, its path relative to the store and its writer's `intent`."""

    kind: str
    folder: str
    intent: dict[str, Any]


class Journal:
    """A store's write-ahead journal. Like the store, it does not support concurrent writers."""

    def __init__(self, store: Folder):
        self.store = store
        self._entries = Folder(store.spark, store / "journal")
        self._own: dict[str, ManagedFolder] = {}

    def new_folder(
        self, kind: str, parent: Folder, prefix: str, **intent: Any
    ) -> ManagedFolder:
        """Record and return a new output folder under `parent`, which must be inside the store."""
        folder = ManagedFolder(parent, prefix)
        entry_folder = ManagedFolder(self._entries, kind)
        entry = JournalEntry(kind, self._relative(folder), intent)
        entry_folder.write_json(_ENTRY_FILE, entry._asdict())
        self._own[entry.folder] = entry_folder
        return folder

    def discard(self, folder: ManagedFolder) -> None:
        """Delete a folder created by this run, then delete its journal entry."""
        folder.discard()
        self._own.pop(self._relative(folder)).discard()

    def settle(self, relative_path: str) -> None:
        """Close the entry for a committed folder, given its path relative to the store."""
        if relative_path in self._own:
            self._own.pop(relative_path).discard()
            return
        for name, entry in self._open_entries().items():
            if entry.folder == relative_path:
                self._entries.write_bytes(f"{name}/{_SETTLED_MARKER}", b"")

    def unfinished(self) -> list[JournalEntry]:
        """Return the open entries from other runs whose folders still exist."""
        entries = self._open_entries().values()
        return [
            e
            for e in entries
            if e.folder not in self._own and self.store.exists(e.folder)
        ]

    def _open_entries(self) -> dict[str, JournalEntry]:
        entries = {}
        closed_names = set(self._entries.children_holding(_SETTLED_MARKER))
        for name in self._entries.children_holding(_ENTRY_FILE):
            if name not in closed_names:
                try:
                    entries[name] = JournalEntry(
                        **self._entries.read_json(f"{name}/{_ENTRY_FILE}")
                    )
                except (json.JSONDecodeError, UnicodeDecodeError):
                    # A truncated entry means the run was interrupted before creating its folder.
                    continue
        return entries

    def _relative(self, folder: Folder) -> str:
        return folder.path.removeprefix(f"{self.store.path}/")
