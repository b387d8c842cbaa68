"""Small test tables covering edge cases. All data is synthetic."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from functools import cache

POSITIVE_WORDS = "good great tasty fresh isn't rock'n'roll herself".split()
NEGATIVE_WORDS = "bad awful slow cold not never".split()
FILLER_WORDS = (
    "the and it it's food place staff We WAS café 5star well-done x''y İx".split()
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "!!!",
    "the and of",
    "herself",
    "很好吃",
    "zzz",
    "a" + "'b" * 3000,
]
LABELS = [0, 0, 0, 4, 4, 4, 4, 1, 2, 3, None, -1, 40]
VENUES = [2**40, 2**40, 2**40, 7, 7, 8, None]

MALFORMED_RECORDS = [
    None,
    "",
    "[1, 2]",
    "null",
    '{"label": 4, "text": "cut o',
    '{"label": 4, "text": "good"} and more',
    '{"Label": 4, "Text": "good"}',
    '{"label": null, "text": "good"}',
    '{"label": 3.5, "text": "good"}',
    '{"label": true, "text": "good"}',
    '{"label": "4.0", "text": "good"}',
    '{"label": 4294967300, "text": "good"}',
    '{"label": 4.0, "text": 12}',
    '{"label": "0", "text": null}',
    '{"meta": {"label": 0, "text": "bad"}, "text": "great", "label": 4}',
]


@cache
def tables() -> dict[str, list[tuple]]:
    """Return deterministic rows for every input table."""
    rng = random.Random(11)
    feed = _generate_feed(rng)
    return {
        "review_train": _reviews(rng, 260) + _generate_rising_word_reviews(),
        "review_test": _reviews(rng, 90),
        "tagged_reviews": _generate_tagged_reviews(rng),
        "review_landing": _generate_landing_records(rng),
        "review_feed": feed,
        "late_ratings": _generate_ratings(rng, feed),
        **_generate_order_tables(rng),
    }


def _generate_review(rng: random.Random) -> tuple[int | None, str | None]:
    label = rng.choice(LABELS)
    if rng.random() < 0.12:
        return label, rng.choice(EDGE_CASE_TEXTS)
    sentiment_words = POSITIVE_WORDS if (label or 0) > 2 else NEGATIVE_WORDS
    rare_word = "".join(rng.choices("qxz", k=4))
    words = rng.choices(
        [*sentiment_words, *POSITIVE_WORDS, *NEGATIVE_WORDS, *FILLER_WORDS, rare_word],
        k=rng.randint(1, 14),
    )
    return label, "".join(
        word + rng.choice([" ", " ", ", ", "!\n", "  "]) for word in words
    )


def _reviews(rng: random.Random, count: int) -> list[tuple]:
    timestamps = [None, datetime(1970, 1, 1), datetime(2023, 3, 31, 23, 59, 59, 999999)]
    timestamps += [
        datetime(2023, 1, 1) + timedelta(days=days) for days in range(0, 200, 5)
    ]
    # The train and test tables sample from the same ID range, which includes negative IDs.
    return [
        (review_id, *_generate_review(rng), rng.choice(VENUES), rng.choice(timestamps))
        for review_id in rng.sample(range(-100, 400), count)
    ]


def _generate_rising_word_reviews() -> list[tuple]:
    """Generate reviews with words that are unseen in one year and common in the next."""
    samples = [
        (0, "bad", 2020),
        (4, "good", 2020),
        (4, "wicked", 2021),
        (0, "naff", 2021),
    ] * 14
    return [
        (1000 + index, label, text, None, datetime(year, 6, 1))
        for index, (label, text, year) in enumerate(samples)
    ]


def _add_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    return rows + rng.choices(rows, k=len(rows) // 5)


def _generate_tagged_reviews(rng: random.Random) -> list[tuple]:
    modes = ["train"] * 8 + ["test"] * 4 + ["predict", "TRAIN", "test ", "", None]
    markets = ["north", "north", "north ", "North", None]
    rows = [
        (rng.choice(modes), *_generate_review(rng), rng.choice(markets))
        for _ in range(220)
    ]
    rows += [("train", 4, "good", "one class"), ("test", 0, "bad", "one class")]
    return _add_duplicates(rng, [*rows, ("test", 4, "good", "untrained")])


def _generate_landing_records(rng: random.Random) -> list[tuple]:
    files = [
        "train_data/a",
        "train_data/b",
        "train_data/B",
        "test_data/a",
        "misc/train_data/a",
    ]
    records = [
        json.dumps(dict(zip(("label", "text"), _generate_review(rng))))
        for _ in range(160)
    ]
    rows = [
        (key, rng.choice(files), data)
        for key, data in enumerate(records + MALFORMED_RECORDS)
    ]
    return _add_duplicates(rng, [*rows, (999, "test_data/empty", None)])


def _generate_feed(rng: random.Random) -> list[tuple]:
    day = timedelta(hours=24)
    delays = [timedelta(seconds=3)] * 5 + [
        day,
        day + timedelta(microseconds=1),
        3 * day,
        -day,
    ]
    extreme_timestamps = (
        datetime(1, 1, 9),
        datetime(1582, 10, 10),
        datetime(9999, 12, 20),
    )
    rows = [
        (-ts.year, 1, False, 4, "tasty ancient", 7, ts, ts) for ts in extreme_timestamps
    ]
    for review_id in range(70):
        for revision in rng.sample(range(1, 5), rng.randint(1, 4)):
            changed_at = datetime(2025, 1, 12) + timedelta(
                minutes=rng.randrange(0, 10000, 30)
            )
            label, text = _generate_review(rng)
            rows.append(
                (
                    review_id,
                    revision,
                    rng.random() < 0.2,
                    label if rng.random() < 0.6 else None,
                    text,
                    rng.choice([*VENUES, 100 + review_id]),
                    changed_at if rng.random() < 0.95 else None,
                    changed_at + rng.choice(delays),
                )
            )
    return _add_duplicates(rng, rows)


def _generate_ratings(rng: random.Random, feed: list[tuple]) -> list[tuple]:
    week = timedelta(hours=168)
    microsecond = timedelta(microseconds=1)
    delays = [
        timedelta(0),
        -microsecond,
        week,
        week + microsecond,
        timedelta(hours=5),
        timedelta(days=2),
    ]
    rows = [(-1, 12345, 4, datetime(2025, 1, 14), datetime(2025, 1, 14))]
    for rating_id, version in enumerate(
        rng.choices([r for r in feed if r[1] == 1], k=120)
    ):
        rated_at = version[6] and version[6] + rng.choice(delays)
        rows.append((rating_id, version[0], rng.choice(LABELS), rated_at, version[7]))
    return _add_duplicates(rng, rows)


def _generate_order_tables(rng: random.Random) -> dict[str, list[tuple]]:
    def maybe_null(value):
        return value if rng.random() < 0.95 else None

    cutoffs = [datetime(1998, month, day) for month, day in ((8, 4), (9, 3), (10, 3))]
    ship_dates = [
        datetime(1996, 5, 5),
        *cutoffs,
        *(cutoff - timedelta(seconds=1) for cutoff in cutoffs),
    ]
    year_starts = [datetime(1996, 1, 1), datetime(1997, 1, 1)]
    order_dates = [
        datetime(1996, 1, 1, 12),
        *year_starts,
        *(start - timedelta(seconds=1) for start in year_starts),
    ]
    line_items = [
        (
            rng.randrange(42),
            maybe_null(rng.randrange(9)),
            maybe_null(float(rng.randint(-15, 60))),
            maybe_null(rng.randint(100, 99999) / 100),
            maybe_null(rng.randint(0, 10) / 100),
            maybe_null(rng.randint(0, 8) / 100),
            maybe_null(rng.choice("ANRa")),
            maybe_null(rng.choice("FO")),
            maybe_null(rng.choice(ship_dates)),
        )
        for _ in range(480)
    ]
    line_items += [(3, 1, float("nan"), 1.0, 0.0, 0.0, "X", "F", ship_dates[0])]
    line_items += [(4, 1, None, None, None, None, "Y", "F", ship_dates[0])]
    return {
        "lineitem": _add_duplicates(rng, line_items),
        "orders": [
            (
                key,
                *map(
                    maybe_null,
                    (rng.randrange(11), float(key // 3), rng.choice(order_dates)),
                ),
            )
            for key in range(40)
        ],
        "customer": [
            (key, maybe_null(f"Customer {key}"), maybe_null(key % 3))
            for key in range(10)
        ],
        "supplier": [(key, maybe_null(key % 4)) for key in range(8)],
        "nation": [(0, "EAST", 2), (1, "FAR EAST", 2), (2, "WEST", 1)],
        "region": [(1, "AMERICA"), (2, "ASIA")],
    }
