"""Release gate: checks with a row filter, a failure count and limits of their own."""

from __future__ import annotations

import dataclasses
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from roomledger.sources.sinks import write_counted


@dataclasses.dataclass(frozen=True)
class GateCheck:
    """One check of a release.

    ``failures`` finds the failing records among the filtered ``rows``; their
    number is compared with the limits.  A limit of ``None`` is never exceeded.
    """

    name: str
    rows: DataFrame
    failures: Callable[[DataFrame], DataFrame]
    warn_above: int | None = 0
    error_above: int | None = None

    def status(self, failures: int) -> str:
        """``error``, ``warn`` or ``pass`` for a number of failures."""
        if self.error_above is not None and failures > self.error_above:
            return "error"
        return "warn" if self.warn_above is not None and failures > self.warn_above else "pass"


def run_gate(checks: Sequence[GateCheck], failures_dir: str) -> list[tuple[str, int, int, str]]:
    """Name, rows checked, failures and status of each check, whose failing records are kept in a folder of its name."""
    report = []
    for check in checks:
        failures = write_counted(check.failures(check.rows), f"{failures_dir}/{check.name}")
        report.append((check.name, check.rows.count(), failures, check.status(failures)))
    return report
