"""Small synthetic datasets for the tests."""

import random
from datetime import UTC, datetime

DAY = 86_400
START = 1_262_304_000

# Twelve ratings whose effects and errors were computed independently of the library.
EXAMPLE_FILMS = [
    (10, "Alpha (1990)", "Action|Drama"),
    (20, "Beta (1991)", "Comedy"),
    (30, "Gamma (1992)", "Action|Drama"),
]
EXAMPLE_TRAIN = [
    (1, 1, 10, 5.0, 946684800),
    (2, 1, 20, 4.0, 949710600),
    (3, 2, 10, 4.0, 949368600),
    (4, 2, 20, 2.0, 952732800),
    (5, 2, 30, 3.5, 960593400),
    (6, 3, 10, 4.5, 952300800),
    (7, 3, 30, 3.0, 963970200),
    (8, 4, 20, 2.0, 950225400),
]
EXAMPLE_TEST = [
    (9, 1, 30, 4.5, 961372800),
    (10, 3, 20, 2.5, 953170200),
    (11, 4, 10, 4.0, 950657400),
    (12, 4, 30, 2.0, 972604800),
]

_INVALID_RATINGS = [
    (None, 1, 3.0, START),
    (1, None, 3.0, START),
    (1, 1, None, START),
    (1, 1, 3.0, None),
    (None, None, None, None),
    (None, None, None, None),
    (2, 2, float("nan"), START),
    (2, 2, float("inf"), START),
    (901, 902, -0.5, START),
    (903, 2, 5.5, START),
]
_GENRES = [
    None,
    "",
    "|",
    "A",
    "A|B",
    "B|A",
    "A|A|B",
    "a",
    "A ",
    "B||C",
    "C|D|A",
    "Ünï|😀",
]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build input tables that cover edge cases.

    A third of the ratings are duplicates of one row. There are also nulls, NaN, negative and huge
    ids, ratings between half stars, timestamps before 1970 and in milliseconds, isolated users,
    films missing from the catalog, unrated films, redelivered events, and timestamp ties.
    """
    rng = random.Random(7)
    users = [*range(-2, 44), 2**62]
    items = [*range(-1, 22), 2**40]

    def random_rating(user_ids=users, item_ids=items, days=1500):
        stars = rng.randint(0, 10) / 2 if rng.random() < 0.9 else rng.uniform(0, 5)
        ts = START + rng.randrange(days * 48) * 1800
        return rng.choice(user_ids), rng.choice(item_ids), stars, ts

    ratings = [random_rating() for _ in range(1400)]
    ratings += [random_rating(range(50, 90), range(15, 60)) for _ in range(90)]
    ratings += [
        (3, 3, 2.0, -40 * DAY - 1),
        (4, 5, 1.0, START * 1000),
        (700, 700, 0.0, START),
    ]
    ratings += [(701, 701, 5.0, START), (702, 701, 5.0, START), *_INVALID_RATINGS]
    ratings += [(5, 5, 4.0, START + 9 * DAY)] * 750
    rng.shuffle(ratings)

    probe = [
        random_rating(range(-2, 95), range(-1, 70), days=2500) for _ in range(250)
    ] + _INVALID_RATINGS
    probe += [random_rating([6]) for _ in range(15)]
    probe += [(700, 700, 0.0, START), (7, 7, 2.0, -DAY * 900)] * 2

    events = [
        random_rating(range(40, 48), range(18, 24), days=4) for _ in range(150)
    ] + _INVALID_RATINGS
    events += [(5, 5, stars, START + 9 * DAY) for stars in (1.0, 2.0)]
    events += [(3, 3, 5.0, -41 * DAY), (4, 5, 3.0, START), (800, 801, 2.5, START)]
    delays = [-5, 0.5, DAY, DAY + 0.999, DAY + 1, 20 * DAY]
    feed = [
        (
            event_id,
            *event,
            datetime.fromtimestamp((event[3] or START) + rng.choice(delays), UTC),
        )
        for event_id, event in enumerate(events)
    ]
    feed += rng.choices(feed, k=40) + [feed[0]] * 100
    rng.shuffle(feed)

    wait_seconds = [-1, 0, 1, DAY, DAY + 1]
    requests = [
        (user, item, ts and ts - rng.choice(wait_seconds))
        for user, item, _, ts in events * 2
    ]
    requests += [(user, item, ts) for user, item, _, ts in probe]

    # Covers the most active user, an item's first rater, an item's only rater, a feed-only user,
    # and unknown and null ids.
    users_to_delete = [5, 3, 700, 701, 800, 41, 41, 2**62, 999, None]

    titles = [None, "", "Vexlur (1994)", "VEXLUR (2003) ", 'The "Othe": Ré']
    return {
        "ratings": [(i * 3 - 100, *row) for i, row in enumerate(ratings)],
        "probe_ratings": [(i, *row) for i, row in enumerate(probe)],
        "films": [(n, titles[n % 5], _GENRES[n % 12]) for n in range(1, 68) if n % 9],
        "rating_feed": feed,
        "score_requests": [(i, *row) for i, row in enumerate(requests)],
        "deletion_requests": [
            (n, user, n % 3 or None) for n, user in enumerate(users_to_delete)
        ],
    }
