"""Column expressions for parsing run logs and classifying the service's HTTP status codes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefixes of the result lines in a run's log.
STATUS_PREFIX = "Deployment status: "
MESSAGE_PREFIX = "Message: "
RESPONSES_PREFIX = "Collected responses: "
TRACEBACK_LINE = "Traceback (most recent call last):"

TOO_MANY_REQUESTS = 429


def _normalize_log(log_column: str) -> Column:
    """Convert CRLF to LF and pad the log with LFs, so that every line is delimited on both sides."""
    return F.concat(
        F.lit("\n"), F.replace(log_column, F.lit("\r\n"), F.lit("\n")), F.lit("\n")
    )


def last_line_after(prefix: str, log_column: str = "log_text") -> Column:
    """Return the rest of the last line that starts with `prefix`, or null if no line matches."""
    log = _normalize_log(log_column)
    marker = "\n" + prefix
    return F.when(
        log.contains(marker),
        F.substring_index(F.substring_index(log, marker, -1), "\n", 1),
    )


def last_exception(log_column: str = "log_text") -> Column:
    """Return the exception line (first unindented line) of the last Python traceback, or null if there is none."""
    log = _normalize_log(log_column)
    marker = f"\n{TRACEBACK_LINE}\n"
    line = F.regexp_extract(
        F.substring_index(log, marker, -1), r"(?:^|\n)([^ \t\n][^\n]*)", 1
    )
    return F.when(log.contains(marker), F.nullif(line, F.lit("")))


def run_succeeded(log_column: str = "log_text") -> Column:
    """Check the log for an exact 'completed' status line, since the exit code is 0 even on failure."""
    return F.coalesce(
        _normalize_log(log_column).contains(f"\n{STATUS_PREFIX}completed\n"),
        F.lit(False),
    )


def run_failed(log_column: str = "log_text") -> Column:
    """Check whether the log lacks a 'completed' status line. Returns null if the log is null."""
    return F.when(F.col(log_column).isNotNull(), ~run_succeeded(log_column))


def call_succeeded(status_column: str = "http_status") -> Column:
    """Check whether the service returned a 2xx status. A timeout (null) counts as a failure."""
    return F.coalesce(F.col(status_column).between(200, 299), F.lit(False))


def is_retryable(status_column: str = "http_status") -> Column:
    """Check whether a failure is transient: a timeout, throttling or a server error."""
    status = F.col(status_column)
    return status.isNull() | (status == TOO_MANY_REQUESTS) | (status >= 500)
