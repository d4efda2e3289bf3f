"""The result of a data quality check: its output rows and pass/fail status."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

logger = logging.getLogger(__name__)


class CheckFailed(Exception):
    """Raised when a check fails in strict mode."""


@dataclass(frozen=True)
class CheckResult:
    """The result of a check, with its full output in ``rows`` and one message per failure in ``problems``."""

    check: str
    rows: DataFrame
    problems: tuple[str, ...]

    @property
    def passed(self) -> bool:
        """Whether the check found no problems."""
        return not self.problems

    def report(self, strict: bool = False) -> DataFrame:
        """Log the outcome and return the rows. If ``strict``, a failure raises ``CheckFailed``."""
        if self.passed:
            logger.info("%s passed", self.check)
            return self.rows
        message = "\n  ".join(
            [f"{self.check} found {len(self.problems)} problem(s):", *self.problems]
        )
        if strict:
            raise CheckFailed(message)
        logger.warning(message)
        return self.rows
