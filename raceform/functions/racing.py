"""Racing domain rules: outcomes, track types, start buckets and race keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A status containing any of these keywords (case-insensitive) is a did-not-finish (DNF).
DNF_KEYWORDS = ("dnf", "accident", "engine")

# Inclusive upper bound on grid position for each start bucket, in ascending order.
START_BUCKETS = {"front": 5, "upper_mid": 12, "mid": 24, "back": 40}

# Defaults for unknown track types and teams.
DEFAULT_TRACK_TYPE = "intermediate_1p5"
UNKNOWN_TEAM = "Unknown Team"

RACE_KEY_BASE = 100


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def is_dnf(status_col: str = "status") -> Column:
    """Check whether the status indicates a DNF, returning null for a null status."""
    return F.col(status_col).rlike("(?i)" + "|".join(DNF_KEYWORDS))


def dnf_flag(status_col: str = "status") -> Column:
    """Return 1 for a DNF keyword match, else 0. Other retirements, such as brakes, return 0."""
    return flag(is_dnf(status_col))


def has_known_team() -> Column:
    return F.col("team").isNotNull() & ~F.col("team").isin("", UNKNOWN_TEAM)


def classify_track(length_miles: Column) -> Column:
    """Classify a track by length, using the default type if the length is null."""
    return (
        F.when(length_miles < 1, "short_flat")
        .when(length_miles < 1.05, "flat_1mile")
        .when(length_miles >= 2, "superspeedway")
        .otherwise(DEFAULT_TRACK_TYPE)
    )


def start_bucket(start_pos: Column) -> Column:
    """Return the bucket for a starting position, or null outside (0, 40]."""
    bucket = F.when(start_pos <= 0, F.lit(None))
    for name, upper_bound in START_BUCKETS.items():
        bucket = bucket.when(start_pos <= upper_bound, name)
    return bucket


def race_key(season: Column, race_num: Column) -> Column:
    """Build a readable key such as 202407, unique within a series if race numbers are below 100."""
    return season.cast("long") * RACE_KEY_BASE + race_num
