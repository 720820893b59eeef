"""Login and duration checks that a WMS or EWM task must pass to count as labour."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from frostdock.rules import MACHINE_LOGINS, MAX_TASK_MINUTES


def is_machine(login_col: str) -> Column:
    """Check whether the trimmed login belongs to automated equipment. Null if the login is null."""
    return F.trim(login_col).isin(*MACHINE_LOGINS)


def is_person(login_col: str) -> Column:
    return ~is_machine(login_col)


def is_valid_duration(minutes_col: str) -> Column:
    """Check that a duration is non-negative and at most one day."""
    return F.col(minutes_col).between(0, MAX_TASK_MINUTES)
