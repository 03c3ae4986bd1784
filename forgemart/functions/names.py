"""Column helpers for repository names, account logins and hourly filenames."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    endswith,
    format_string,
    lit,
    regexp_replace,
    substring_index,
    when,
)

from forgemart.functions.clock import day_of

BOT_SUFFIX = "[bot]"

# YYYY-MM-DD-H.json.gz. The hour is not zero-padded, so filenames don't sort chronologically.
HOURLY_FILE_PATTERN = r"\A(\d{4}-\d\d-\d\d)-(1?\d|2[0-3])\.json\.gz\z"


def extract_org(repo_name: Column | str) -> Column:
    """Return the owner from ``owner/name``, or the whole string if it has no slash."""
    return substring_index(repo_name, "/", 1)


def is_marked_bot(login: Column | str) -> Column:
    """Return whether the login ends with the bot suffix."""
    return endswith(login, lit(BOT_SUFFIX))


def hourly_filename(hour: Column | str) -> Column:
    """Return the name of the event file for the given hour."""
    return format_string("%s-%d.json.gz", day_of(hour).cast("string"), F.hour(hour))


def parse_file_hour(filename: Column) -> Column:
    """Parse the start timestamp from an hourly filename; null if it doesn't match the pattern."""
    start = regexp_replace(filename, HOURLY_FILE_PATTERN, "$1 $2:00:00")
    return when(filename.rlike(HOURLY_FILE_PATTERN), start).try_cast("timestamp_ntz")
