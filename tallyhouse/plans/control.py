"""Run control: decide for each output whether to build it, skip it or stop the job."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from tallyhouse.sources.tables import Table


class JobStopped(RuntimeError):
    """Raised when a stop is requested. Published outputs are retained, and a resumed run continues from there."""


@dataclass(frozen=True)
class RunControl:
    """Options shared by the stages of one run.

    Attributes:
        resume: Skip outputs that were already fully built from the same inputs.
        stop_before: Callback invoked with each output's name before it is built. Returning True stops the job
            gracefully, for example when a maintenance window closes.
    """

    resume: bool = False
    stop_before: Callable[[str], bool] | None = None

    def should_build(self, table: Table, input_fingerprint: str | None) -> bool:
        """Return True if ``table`` must be built, or False if its stored version can be reused.

        Args:
            input_fingerprint: Fingerprint of the inputs, to be stored as ``built_from``. None if unavailable.

        Raises:
            JobStopped: The table must be built, but ``stop_before`` requested a stop.
        """
        if (
            self.resume
            and input_fingerprint
            and table.version().built_from == input_fingerprint
        ):
            return False
        if self.stop_before and self.stop_before(table.name):
            raise JobStopped(f"Stopped before {table.name}")
        return True


def compute_fingerprint(*tables: Table) -> str | None:
    """Return a fingerprint of the tables' current content, or None if any of them has no published version."""
    versions = [table.version() for table in tables]
    return (
        " ".join(version.content_id for version in versions)
        if all(v.number for v in versions)
        else None
    )
