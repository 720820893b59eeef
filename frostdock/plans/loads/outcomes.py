"""Track the outcome of loading each landing file into a history table."""

import uuid
from collections.abc import Mapping
from enum import StrEnum

from frostdock.sources.files import HadoopDirectory
from frostdock.sources.landing import name_from_disk, encode_file_name
from frostdock.sources.tables import CommitMetadata, StoredTable


class Outcome(StrEnum):
    LOADED = "loaded"
    REFUSED = "refused"


class LoadOutcomeLog:
    """Per-file outcome markers, stored at ``<table>/_outcomes/<series>/<outcome>/<file name>``.

    The table's commit metadata records only the last file loaded. That file's marker is written
    the next time the log is opened, so a crash cannot leave a loaded file unrecorded.
    """

    def __init__(self, table: StoredTable, marks: CommitMetadata | None = None) -> None:
        marks = table.resume() if marks is None else marks
        self._notes = HadoopDirectory(
            table.spark, f"{table.path}/_outcomes/{marks.get('series', 'first')}"
        )
        if "last file" in marks:
            self.note(marks["last file"], Outcome.LOADED)

    def of(self, file_name: str) -> Outcome | None:
        """Return the file's outcome, if any. A successful reload overrides an earlier rejection."""
        recorded = (
            outcome
            for outcome in Outcome
            if self._notes.exists(_outcome_marker_path(file_name, outcome))
        )
        return next(recorded, None)

    def all(self) -> dict[str, Outcome]:
        return {
            name_from_disk(name): outcome
            for outcome in reversed(Outcome)
            for name in self._notes.names(f"{outcome}/*")
        }

    def reason_for_refusal(self, file_name: str) -> str:
        return self._notes.read_text(_outcome_marker_path(file_name, Outcome.REFUSED))

    def note(self, file_name: str, outcome: Outcome, reason: str = "") -> None:
        if not self._notes.exists(_outcome_marker_path(file_name, outcome)):
            self._notes.publish_text(_outcome_marker_path(file_name, outcome), reason)


def build_load_metadata(file_name: str) -> CommitMetadata:
    """Build the metadata to commit together with a file's rows."""
    return {"last file": file_name}


def start_outcome_series(
    table: StoredTable, outcomes: Mapping[str, Outcome]
) -> CommitMetadata:
    """Record outcomes in a new series and return the commit metadata that activates it."""
    metadata = {"series": uuid.uuid4().hex}
    outcome_log = LoadOutcomeLog(table, metadata)
    for file_name, outcome in outcomes.items():
        outcome_log.note(file_name, outcome, "found when the archive was replayed")
    return metadata


def _outcome_marker_path(file_name: str, outcome: Outcome) -> str:
    return f"{outcome}/{encode_file_name(file_name)}"
