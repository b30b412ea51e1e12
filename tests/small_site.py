"""Synthetic test dataset with six items, four users and seventeen visits."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from clicktrail.sources.tables import literal_table
from tests.support import items_table, visits_table

# Item 6 is never visited; item 99 appears in VISITS but is missing here.
ITEMS = [
    (1, "dance", "brown", "blue"),
    (2, "dj", "red", "brown"),
    (3, "dj", "blonde", "green"),
    (4, "flirt", "brown", "brown"),
    (5, "dance", "blonde", "blue"),
    (6, "flirt", "red", "green"),
]

# User 9 appears in VISITS but is missing here.
USERS = [(1, "USA"), (2, "USA"), (3, "Japan"), (4, "USA")]

VISITS = [
    (1, 1, 0),
    (1, 2, 60),
    (
        1,
        1,
        120,
    ),  # Repeat visit: deduplicated, but keeps the session open across the next gap.
    (1, 3, 28_919),  # One second under eight hours later.
    (1, 4, 57_719),  # Exactly eight hours later: starts a new session.
    (1, 5, 100_000),
    (1, 2, 100_000),  # Same timestamp: log order breaks the tie.
    (2, 1, 0),
    (2, 2, 10),
    (2, 1, 20),
    (3, 99, 9),  # Logged out of order.
    (3, 4, 0),
    (3, 3, 5),
    (4, 5, 0),
    (4, 5, 30),
    (9, 1, 0),
    (9, 4, 7),
]

EXPECTED_REPORT = (5, 2, 2.4, "dj", 3, "USA", 3.5)


class Site(NamedTuple):
    visits: DataFrame
    items: DataFrame
    users: DataFrame
    clean: DataFrame
    catalog: DataFrame
    directory: DataFrame


def tables(spark):
    users = literal_table(spark, USERS, "user_id long, country string")
    return visits_table(spark, VISITS), items_table(spark, ITEMS), users


def write_csv_files(folder):
    """Write the dataset as three CSV files and return the items, users and events paths."""
    files = {
        "items.csv": [("item_id", "category", "hair", "eyes"), *ITEMS],
        "users.csv": [("user_id", "country"), *USERS],
        "events.csv": [("user_id", "item_id", "timestamp"), *VISITS],
    }
    for name, lines in files.items():
        (folder / name).write_bytes(
            "".join(",".join(map(str, line)) + "\r\n" for line in lines).encode()
        )
    return [str(folder / name) for name in files]
