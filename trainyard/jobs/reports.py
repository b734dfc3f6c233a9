"""Execute a plan with side effects exactly once and persist its report."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, count_if, when

from trainyard.scratch import materialize_with_totals

logger = logging.getLogger(__name__)


class IncompleteJobError(RuntimeError):
    """Raised when a job finishes with failed entries. ``report`` has one row per entry."""

    def __init__(self, message: str, report: DataFrame):
        super().__init__(message)
        self.report = report


def run_and_report(
    job_name: str,
    outcomes: DataFrame,
    detail_cols: Sequence[str],
    failure_outcomes: Sequence[str] = ("failed",),
    strict: bool = True,
) -> DataFrame:
    """Materialize and return ``outcomes`` so that later reads do not repeat the side effects.

    If any row's ``outcome`` is in ``failure_outcomes``, log a warning, or raise if ``strict`` is
    set. The message includes the ``detail_cols`` of one such row as an example.
    """
    is_failure = col("outcome").isin(*failure_outcomes)
    report, totals = materialize_with_totals(
        outcomes,
        entries=count("*"),
        problems=count_if(is_failure),
        example=F.min(when(is_failure, concat_ws(" ", *detail_cols))),
    )
    logger.info("%s: %d entries", job_name, totals["entries"])
    if totals["problems"]:
        message = (
            f"{job_name}: {totals['problems']} of {totals['entries']} entries "
            f"{' or '.join(failure_outcomes)}, such as {totals['example'].strip()}"
        )
        if strict:
            raise IncompleteJobError(message, report)
        logger.warning(message)
    return report
