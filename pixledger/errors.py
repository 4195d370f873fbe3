"""The exception that jobs raise to abort, and helpers for reporting rows that fail validation."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixledger.session import checkpoint_with_metrics


class ReleaseError(Exception):
    """Raised when a job aborts to avoid publishing incorrect data."""


@dataclass(frozen=True)
class Finding:
    """The number of rows that failed a validation check, with an example value. Falsy if no rows failed."""

    problem: str
    count: int
    example: object

    def __bool__(self) -> bool:
        return self.count > 0

    def __str__(self) -> str:
        return f"{self.problem}: {self.count}, for example {self.example!r}"

    def refuse(self) -> None:
        """Raise a ReleaseError if any row failed the check."""
        if self:
            raise ReleaseError(str(self))


def find(invalid_df: DataFrame, problem: str, example: Column | str) -> Finding:
    """Summarise a DataFrame of invalid rows as a Finding."""
    return Finding(problem, *invalid_df.agg(F.count("*"), F.min(example)).first())


def checkpoint_and_validate(
    df: DataFrame, problem: str, is_invalid: Column, example: Column
) -> tuple[DataFrame, Finding]:
    """Checkpoint all rows and summarise the invalid ones in the same pass."""
    checkpointed_df, metrics = checkpoint_with_metrics(
        df, F.count_if(is_invalid), F.min(F.when(is_invalid, example))
    )
    return checkpointed_df, Finding(problem, *metrics)
