"""Edge-case rows to add to the sample tables. All of them, including the malformed text, are synthetic test data."""

import random
import shutil
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq

from clicktrail.functions.times import DAY, HOUR
from clicktrail.plans.inputs import TRAINING_END

MAX_ID = 2**63 - 1
_START = TRAINING_END + 2 * DAY
_NEW_KEY_OFFSET = 10**15


def _utc_datetime(seconds):
    return datetime.fromtimestamp(seconds, timezone.utc)


def _visits():
    """Yield (user, item, timestamp, interaction, arrival delay) tuples."""
    rng = random.Random(1)
    yield from [
        (900, 1, _START, 1.0, 0),
        (900, 2, _START + 8 * HOUR, 1.0, 0),
        (900, 3, _START + 16 * HOUR - 1, 1.0, 0),
    ]
    # The last visit arrives a day late and merges two sessions.
    yield from [
        (901, 4, _START, 1.0, 0),
        (901, 5, _START + 14 * HOUR, 1.0, 0),
        (901, 6, _START + 7 * HOUR, 1.0, DAY),
    ]
    for item, delay in enumerate((DAY, DAY + 0.001, -DAY, -DAY - 0.001, 0)):
        yield 902, item, _START + item, 2.0, delay
    for item, interaction in enumerate(
        (float("nan"), float("inf"), float("-inf"), -0.0, -1.0, None, 1e-9, 1e9)
    ):
        yield 903, item, _START, interaction, 1
    yield from [
        (-5, MAX_ID, 5, 0.0, _START),
        (-5, -3, -5, 0.0, _START),
        (-5, 1, -8 * HOUR - 5, 1.0, _START),
    ]
    yield from [
        (None, None, None, None, _START),
        (MAX_ID, 800, _START, 1.0, 0),
        (MAX_ID, 801, _START, 1.0, 0),
    ]
    # A session that straddles the end of the training period.
    yield from [(904, item, TRAINING_END + item - 2, 1.0, 0) for item in range(5)]
    # Users who visit every front-page item in one second, at the bounds of the 30-minute window after their request.
    for user, offset in ((910, 0), (911, 1), (912, 1800), (913, 1801)):
        yield from [(user, item, _START + 600 + offset, 1.0, 5) for item in range(24)]
    # A hot user with a third of all rows, and one visit that is redelivered many times.
    for _ in range(3000):
        yield 905, rng.randrange(60), TRAINING_END + rng.randrange(
            -3 * DAY, 3 * DAY
        ), rng.random(), 3
    yield from [(906, 7, _START, 1.0, attempt) for attempt in range(200)]


_FILES = {
    ("events", "z.csv"): [
        "note,timestamp,interaction,item_id,user_id\r",
        '"a ""b"", c",100,-1.5,"2", 0000000000000000000001 \r\r',
        "\r",
        ",100,,3,1",
        ",9223372036,1,4,1",
        ",9223372037,1,4,1",
        ",100,1e3,4,1",
        ",100,NaN,4,1",
        ",100,1,4,1,",
        ",100,1,4,\t1",
        ",100,1,4,١",
        ",100,1,4,9223372036854775808",
        '"' + "x," * 5000 + '",101,1,5,1',
    ],
    ("events", "only_header.csv"): ["user_id,item_id,timestamp"],
    ("items", "z.csv"): [
        "hair,item_id",
        ",1",
        "red,2",
        "red, 02",
        "red,3",
        ",3",
        '"",4',
        "Red,7000",
    ],
    ("users", "z.csv"): [
        "country,tier,user_id",
        '"A, B",x,1',
        '"A, B",y,1',
        "A,x,2",
        "a,x,2",
        "A,x",
    ],
    ("sessions", "z.csv"): [
        "user_id,session_items,session_id",
        ' 1," 1,\t2",007,more',
        ",,",
        "1",
        " ",
    ],
}

_DOCUMENTS = (
    '{"k": 1}',
    '{"k": 2, "more": [1]}',
    '{"k": "3"}',
    '{"k": 4.0}',
    '{"k": 5} trailing',
    '{"k": 6}, {"k": 7}',
    '[{"k": 8}]',
    "{'k': 9}",
    '{"inner": {"k": 10}}',
    '{"k": 99999999999999999999}',
    '{"k": 11',
    '{"k":12}],"x":[',
    "",
    None,
)


def _edge_case_rows():
    seed_lists = [
        None,
        [],
        [None],
        [800],
        [801, 800, None, 801],
        [802],
        [MAX_ID, -3],
        list(range(120)) * 2,
    ]
    requests = [(None, _START, seeds) for seeds in seed_lists] + [
        (user, _START + 600, [0]) for user in range(910, 914)
    ]
    lines = [
        (*file_key, line) for file_key, content in _FILES.items() for line in content
    ]
    raw_item_lists = (
        None,
        "",
        "1",
        "1,1",
        " 1, 2,x,-3,4.0,,007,2 ",
        "1,\t2\n,3 4,+5,٣",
        f"{MAX_ID},{MAX_ID + 1},1",
    )
    return {
        "visits": [
            (
                _NEW_KEY_OFFSET + seq,
                user,
                item,
                unix_ts,
                interaction,
                _utc_datetime((unix_ts or 0) + delay),
            )
            for seq, (user, item, unix_ts, interaction, delay) in enumerate(_visits())
        ],
        "performers": 2
        * [
            (800, None, None, None),
            (801, "", "\U0001f3ad", "\U0001f3ad"),
            (802, "￮", "", "new"),
        ],
        "viewers": 2 * [(900, None), (901, ""), (905, "\U0001f3ad")],
        "eval_sessions": [
            (None, user, items)
            for items in raw_item_lists
            for user in (None, "901", "0901", " 901")
        ],
        "rec_requests": [
            (_NEW_KEY_OFFSET + key, user, _utc_datetime(unix_ts), seeds)
            for key, (user, unix_ts, seeds) in enumerate(requests)
        ],
        "upload_lines": [
            (_NEW_KEY_OFFSET + key, *line) for key, line in enumerate(lines)
        ],
        "events": [
            (
                _NEW_KEY_OFFSET,
                datetime(2024, 1, 1) + timedelta(microseconds=index),
                900,
                "view",
                1.0,
                document,
            )
            for index, document in enumerate(_DOCUMENTS)
        ],
    }


def write_edge_case_tables(source, target):
    """Copy the query input tables, adding the edge-case rows and randomizing row order."""
    rows_by_table = _edge_case_rows()
    for name in (*rows_by_table, "part", "orders", "lineitem"):
        table = pq.read_table(f"{source}/{name}.parquet")
        edge_cases = pa.Table.from_pylist(
            [dict(zip(table.column_names, row)) for row in rows_by_table.get(name, [])],
            table.schema,
        )
        combined = pa.concat_tables([table, edge_cases])
        pq.write_table(
            combined.take(random.Random(0).sample(range(len(combined)), len(combined))),
            f"{target}/{name}.parquet",
        )


def write_with_crawlers(source, target, sizes):
    """Copy the hybrid model's input tables, adding one single-session crawler per item count in ``sizes``."""
    for name in ("performers", "viewers", "rec_requests", "eval_sessions"):
        shutil.copy(f"{source}/{name}.parquet", target)
    rng = random.Random(2)
    visits = pq.read_table(f"{source}/visits.parquet")
    user_item_pairs = [
        (950 + i, item)
        for i, size in enumerate(sizes)
        for item in rng.sample(range(max(sizes)), size)
    ]
    crawler_visits = [
        dict(
            zip(
                visits.column_names,
                (
                    2 * _NEW_KEY_OFFSET + seq,
                    *pair,
                    _START + seq,
                    rng.randint(1, 3),
                    _utc_datetime(_START),
                ),
            )
        )
        for seq, pair in enumerate(user_item_pairs)
    ]
    pq.write_table(
        pa.concat_tables([visits, pa.Table.from_pylist(crawler_visits, visits.schema)]),
        f"{target}/visits.parquet",
    )
