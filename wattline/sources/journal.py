"""A batch commit log whose lookups need no directory listing, regardless of its size."""

import json
from urllib.parse import quote

from wattline.sources.files import Location, OwnedLocation

_METADATA_FILE = "_note.json"


class CommitLog:
    """Commit directories numbered from 0, each with a label and metadata, published by rename."""

    def __init__(self, location: Location) -> None:
        self.location = location
        self._size = 0

    def size(self) -> int:
        """Return the number of commits, using exponential search from the last known size."""
        step = 1
        while step:
            if self._entry(self._size + step - 1).exists():
                self._size, step = self._size + step, step * 2
            else:
                step //= 2
        return self._size

    def last(self) -> dict:
        """Return the latest commit's metadata, or an empty dict if there are no commits."""
        size = self.size()
        return self._note(size - 1) if size else {}

    def find(self, label: str) -> dict | None:
        """Return the metadata of the commit ``label``, or ``None`` if it does not exist."""
        pointer = self._pointer(label)
        commit_id = pointer.read_text() if pointer.exists() else ""
        # The pointer is written first, so after a crash it may dangle or refer to another commit.
        metadata = (
            self._note(int(commit_id))
            if commit_id and int(commit_id) < self.size()
            else {}
        )
        return metadata if metadata.get("label") == label else None

    def draft(self) -> OwnedLocation:
        """Return a hidden staging directory for the next commit's files."""
        return self.location.new_child("_draft-")

    def commit(
        self, label: str, metadata: dict, staging_dir: OwnedLocation | None = None
    ) -> None:
        """Append a commit, including any files in ``staging_dir``."""
        staging_dir = staging_dir or self.draft()
        commit_id = self.size()
        (staging_dir / _METADATA_FILE).write_text(
            json.dumps({**metadata, "label": label})
        )
        self._pointer(label).write_text(str(commit_id))
        staging_dir.move_to(self._entry(commit_id))

    def _entry(self, commit_id: int) -> Location:
        return self.location / f"{commit_id:010d}"

    def _note(self, commit_id: int) -> dict:
        return json.loads((self._entry(commit_id) / _METADATA_FILE).read_text())

    def _pointer(self, label: str) -> Location:
        return self.location / f"_labels/{quote(label, safe='')}.txt"
