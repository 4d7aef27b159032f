"""Track file revisions so that a corrected delivery supersedes earlier ones."""

import json
from collections.abc import Iterable, Mapping
from dataclasses import replace

from caseloom.sources.feed import FeedFile
from caseloom.sources.store import Store


def register(
    files: Iterable[FeedFile], store: Store, job: str = "daily"
) -> list[FeedFile]:
    """Assign each file a ``revision`` that increases whenever its fingerprint changes.

    Modification times alone cannot order deliveries: a copy or restore may preserve an older
    timestamp, and replacing a part file may not update its directory. The store therefore journals
    the latest fingerprint and revision per file name, and records each change before any data is
    written under the new revision.
    """
    files = list(files)
    if all(file.revision is not None for file in files):
        return files
    journal, next_entry_path = _read_journal(store, job)
    updates = {}
    for file in files:
        fingerprint, revision = journal.get(file.name, (None, -1))
        if file.fingerprint != fingerprint:
            updates[file.name] = file.fingerprint, max(
                revision + 1, file.entry.modified
            )
    if updates:
        journal |= updates
        store.files.write_text(next_entry_path, json.dumps(journal))
    return [replace(file, revision=journal[file.name][1]) for file in files]


def mark_redelivered(
    min_revisions: Mapping[str, int], store: Store, job: str = "daily"
) -> None:
    """Mark the named files as redelivered, bumping each revision to at least the given minimum."""
    journal, next_entry_path = _read_journal(store, job)
    for name, min_revision in min_revisions.items():
        fingerprint, revision = journal.get(name, (None, -1))
        journal[name] = fingerprint, max(revision + 1, min_revision)
    if min_revisions:
        store.files.write_text(next_entry_path, json.dumps(journal))


def _read_journal(store: Store, job: str) -> tuple[dict, str]:
    """Return the fingerprint and revision per file name, and the next journal entry's path."""
    journal_dir = f"{store.root}/_deliveries/{job}"
    entry_ids = (
        int(name.partition(".")[0]) for name in store.files.find(journal_dir, "*.json")
    )
    latest_id = max(entry_ids, default=0)
    journal = (
        json.loads(store.files.first_line(f"{journal_dir}/{latest_id}.json"))
        if latest_id
        else {}
    )
    return journal, f"{journal_dir}/{latest_id + 1}.json"
