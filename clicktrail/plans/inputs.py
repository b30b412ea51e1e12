"""Input tables and time cutoffs shared by the built-in queries."""

from datetime import datetime, timezone
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.functions.times import WEEK
from clicktrail.operators.baskets import MAX_NARROW
from clicktrail.operators.dimensions import build_item_catalog, build_user_dimension
from clicktrail.operators.sessions import clean_visits, summarize_sessions
from clicktrail.sources.tables import read_table

# Models evaluated on a temporal holdout are trained on visits before TRAINING_END. The final batch of
# incremental jobs starts at LAST_BATCH_START.
TRAINING_END = int(datetime(2025, 4, 14, tzinfo=timezone.utc).timestamp())
LAST_BATCH_START = int(datetime(2025, 4, 21, tzinfo=timezone.utc).timestamp())

# Weekly model retraining cutoffs.
RELEASE_CUTOFFS = range(LAST_BATCH_START - 3 * WEEK, LAST_BATCH_START + 1, WEEK)

# Per-user item limits for pair generation. The size of the stored similarity matrix is reported for each.
PAIRING_LIMITS = (50, 200, MAX_NARROW)


class Inputs:
    """Lazily loaded tables from a source directory."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self._spark = spark
        self._folder = source_dir

    def table(self, name: str) -> DataFrame:
        """Read the named table from the source directory."""
        return read_table(self._spark, self._folder, name)

    def delivered(self, feed: str) -> DataFrame:
        """Return the raw CSV lines of one feed: ``events``, ``items``, ``users`` or ``sessions``."""
        return self.table("upload_lines").filter(F.col("feed") == feed)

    @cached_property
    def visits(self) -> DataFrame:
        """The raw visit log."""
        return self.table("visits")

    @cached_property
    def items(self) -> DataFrame:
        """The raw item table."""
        return self.table("performers")

    @cached_property
    def users(self) -> DataFrame:
        """The raw user table."""
        return self.table("viewers")

    @cached_property
    def requests(self) -> DataFrame:
        """The recommendation requests."""
        return self.table("rec_requests")

    @cached_property
    def test_sessions(self) -> DataFrame:
        """The sessions held out of the visit log for evaluation."""
        return self.table("eval_sessions")

    @cached_property
    def clean(self) -> DataFrame:
        """The cleaned, sessionized visits."""
        return clean_visits(self.visits)

    @cached_property
    def sessions(self) -> DataFrame:
        """The session summaries, with one row per cleaned session."""
        return summarize_sessions(self.clean)

    @cached_property
    def catalog(self) -> DataFrame:
        """The item catalog, with one row per item."""
        return build_item_catalog(self.items)

    @cached_property
    def directory(self) -> DataFrame:
        """The user dimension, with one row per user."""
        return build_user_dimension(self.users)
