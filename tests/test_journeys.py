"""Check click paths and watch times against brute-force reference implementations."""

import itertools
import random
from collections import Counter, defaultdict

from clicktrail.operators.paths import find_frequent_paths
from clicktrail.operators.sessions import clean_visits
from clicktrail.operators.watching import watch_time
from tests.support import rows, visits_table


def test_paths_of_any_length_are_counted_in_few_passes(spark, written_plans):
    """Sessions follow segments of two long, overlapping routes, with two sessions per user and ten minutes per visit."""
    rng = random.Random(0)
    routes = [list(range(-5, 35)), [*range(50, 60), *range(10, 20), *range(60, 70)]]
    sessions = [
        route[rng.randrange(6) : len(route) - rng.randrange(6)] for route in routes * 8
    ]
    sessions += [rng.sample(range(6), rng.randint(2, 5)) for _ in range(80)]
    matches_by_path = defaultdict(list)
    for session_index, items in enumerate(sessions):
        for start, stop in itertools.combinations(range(len(items) + 1), 2):
            matches_by_path[tuple(items[start:stop])].append(
                (session_index // 2, stop == len(items))
            )
    expected = [
        (
            ",".join(map(str, path)),
            len(path),
            len(matches),
            len(dict(matches)),
            sum(is_exit for _, is_exit in matches),
            rate,
        )
        for path, matches in list(matches_by_path.items())
        if len(path) > 1
        and len(matches) >= 3
        and (rate := len(matches) / len(matches_by_path[path[:-1]]))
    ]
    events = [
        (n // 2, item, 10**6 * n + 600 * i)
        for n, items in enumerate(sessions)
        for i, item in enumerate(items)
    ]
    assert rows(
        find_frequent_paths(clean_visits(visits_table(spark, events)), min_sessions=3)
    ) == sorted(expected)
    assert max(row[1] for row in expected) > 32 and len(written_plans) <= 15


def test_watch_time_and_peak_concurrency_match_per_second_counts(spark):
    rng, gap = random.Random(0), 20
    events = [
        (rng.randrange(12), rng.randrange(5), rng.randrange(-150, 150))
        for _ in range(400)
    ]
    events += [*events[:50], (99, 77, 0), (None, 78, 0), (98, 79, 5), (98, 0, 5)]
    durations = defaultdict(list)
    viewer_counts = defaultdict(Counter)
    valid_visits = sorted(
        (visit for visit in dict.fromkeys(events) if None not in visit),
        key=lambda visit: visit[::2],
    )
    for (user, item, ts), (next_user, _, next_ts) in itertools.pairwise(
        [*valid_visits, (None, None, 0)]
    ):
        has_duration = user == next_user and next_ts - ts < gap
        durations[item].append(next_ts - ts if has_duration else None)
        viewer_counts[item].update(range(ts, next_ts) if has_duration else ())
    expected = []
    for item, item_durations in sorted(durations.items()):
        known_durations, peak = [d for d in item_durations if d is not None], max(
            viewer_counts[item].values(), default=0
        )
        peak_ts = min(
            (second for second, n in viewer_counts[item].items() if n == peak),
            default=None,
        )
        expected.append(
            (
                item,
                len(item_durations),
                len(known_durations),
                sum(known_durations),
                peak,
                peak_ts,
            )
        )
    assert rows(watch_time(visits_table(spark, events), gap)) == expected
    assert expected[-2:] == [(77, 1, 0, 0, 0, None), (79, 1, 1, 0, 0, None)]


def test_empty_input_yields_no_paths_or_watch_time(spark):
    assert find_frequent_paths(clean_visits(visits_table(spark, []))).count() == 0
    assert watch_time(visits_table(spark, [])).count() == 0
