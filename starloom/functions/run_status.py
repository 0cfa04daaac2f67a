"""Map observed run statuses to run log codes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Observation types.
LAUNCH = "LAUNCH"
POLL = "POLL"

# Run statuses. Matching is exact; any other value is treated as unknown.
STARTING = "STARTING"
RUNNING = "RUNNING"
SUCCEEDED = "SUCCEEDED"
FAILED = "FAILED"
FAILED_STATUSES = (FAILED, "ERROR", "TIMEOUT")
STOPPED_STATUSES = ("STOPPING", "STOPPED")
FINISHED_STATUSES = (*FAILED_STATUSES, *STOPPED_STATUSES, SUCCEEDED)

# Run log codes. A stopped run is logged with the same code as a successful one.
CODE_IN_PROGRESS = 0
CODE_FAILED = -1
CODE_FINISHED = 1


def status_code(status: Column) -> Column:
    """Return the log code for a status, or null if it is not logged (starting, unknown or null)."""
    return (
        F.when(status == RUNNING, CODE_IN_PROGRESS)
        .when(has_failed(status), CODE_FAILED)
        .when(has_finished(status), CODE_FINISHED)
    )


def has_failed(status: Column) -> Column:
    """Check whether the run failed. Never returns null."""
    return status.isNotNull() & status.isin(*FAILED_STATUSES)


def has_finished(status: Column) -> Column:
    """Check whether the run has finished, regardless of outcome. Never returns null."""
    return status.isNotNull() & status.isin(*FINISHED_STATUSES)
