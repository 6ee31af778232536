"""Small input tables covering edge cases. All names, ratings and malformed lines are synthetic test data."""

import math
import random
from datetime import datetime, timedelta, timezone
from itertools import combinations, pairwise, product

GUEST_USER_ID = 897
POPULAR_MOVIE_ID = 58
HEADER = "userId,movieId,rating,timestamp"
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
FEED_START = datetime(2025, 1, 1, tzinfo=timezone.utc)


def ratings():
    """Return ratings from many low-activity users who share one popular movie, and two heavily overlapping groups of active users."""
    rng = random.Random(1)
    movie_ids = range(100, 180)
    cells = [
        (user, movie)
        for user in range(1, 91)
        for movie in [POPULAR_MOVIE_ID, *rng.sample(movie_ids, rng.randrange(4))]
    ]
    active_users = [5_000_000_000 + index for index in range(26)]
    cells += [
        (user, 100 + 2 * index + offset)
        for index, user in enumerate(active_users)
        for offset in range(18)
    ]
    cells += [
        (user, 7_000_000_000 + offset)
        for user in (-4, -3, 0, 2**63 - 1, -(2**63))
        for offset in range(17)
    ]
    cells += [
        (GUEST_USER_ID, rng.choice([POPULAR_MOVIE_ID, 100, 101, -7]))
        for _ in range(len(cells) // 2)
    ]
    rows = [
        (user, movie, rng.randint(1, 10) / 2, rng.choice([None, 10, 10, 20, 30]))
        for user, movie in cells
    ]
    rows += rows[:20]
    rows += [
        (None, POPULAR_MOVIE_ID, 3.0, 1),
        (3, None, 3.0, 1),
        (None, None, None, None),
        (None, None, None, None),
    ]
    rows += [(4, 999, None, 5), (5, 998, math.nan, 5), (5, 998, math.nan, 5)]
    rows += [(6, POPULAR_MOVIE_ID, math.inf, 99), (7, POPULAR_MOVIE_ID, -math.inf, 99)]
    rows += [
        (8, 100, -1.0, -5),
        (8, 100, 10.0, -5),
        (9, 100, 3.25, 0),
        (95, None, 2.0, 1),
        (96, 997, 0.0, 1),
    ]
    rng.shuffle(rows)
    return rows


def rating_feed():
    """Return rating events covering inserts, updates, late arrivals, future timestamps and duplicate deliveries."""
    rng = random.Random(2)
    users = [
        None,
        GUEST_USER_ID,
        GUEST_USER_ID,
        GUEST_USER_ID,
        1,
        2,
        3,
        8,
        4_001,
        4_002,
        5_000_000_000,
        5_000_000_003,
        5_000_000_006,
    ]
    movies = [None, POPULAR_MOVIE_ID, 9_001, *range(100, 126)]
    rows = []
    for event_id in range(-5, 295):
        received_at = FEED_START + timedelta(
            seconds=900 * event_id, microseconds=999_999
        )
        now = int(received_at.timestamp() - 0.5)
        rated_at = rng.choice(
            [None, -1, 10, 20, 30, now, now + 50, now - 86_400, now - 86_401]
        )
        rating = rng.choice(
            [
                None,
                math.nan,
                math.inf,
                -1.0,
                *(half_stars / 2 for half_stars in range(1, 11)),
            ]
        )
        rows.append(
            (
                event_id,
                rng.choice(users),
                rng.choice(movies),
                rating,
                rated_at,
                received_at,
            )
        )
    return rows + rng.sample(rows, 40) + [rows[7]] * 100


def score_requests():
    users = [None, GUEST_USER_ID, 1, 404, -4, 5_000_000_002, 5_000_000_010]
    movies = [None, POPULAR_MOVIE_ID, 404, 104, 120, 130, 7_000_000_001]
    pairs = [*product(users, movies), *[(5_000_000_002, 104)] * 20]
    return [(request_id, *pair) for request_id, pair in enumerate(pairs)]


def rating_lines():
    """Return synthetic CSV lines, including deliberately malformed records."""
    valid_lines = [
        "1,2,3.5,4",
        " 1 , 2 ,3, 4 ",
        ",,,",
        " , , , ",
        "007,-08,-0.25,-1",
        "1,2,3.5,4",
    ]
    valid_lines += ["9" * 18 + ",1,1." + "3" * 40 + ","]
    wrong_field_count_lines = [
        "1,2,3",
        "1,2,3,5,4",
        "1;2;3;4",
        "\t",
        "1,2,3,4" * 3_000,
        '"1,2",3,4,5',
        "\N{NO-BREAK SPACE}",
    ]
    invalid_field_lines = [
        *(
            "u1,2,3,4",
            "+1,2,3,4",
            "1 1,2,3,4",
            "9" * 19 + ",1,1,1",
            '"1",2,3,4',
            "-,2,3,4",
        ),
        *(HEADER.upper(), f" {HEADER}"),
        *(
            "1,\N{FULLWIDTH DIGIT TWO},3,4",
            "1,2.0,3,4",
            "1,2,3.,4",
            "1,2,.5,4",
            "1,2,1e3,4",
            "1,2,NaN,soon",
        ),
        *(
            "1,2,3,4\t",
            "1,2,3,2020-01-01",
            "1,2,3,4\N{LINE SEPARATOR}",
            "1,2,3,4\N{NEXT LINE}",
        ),
    ]
    files = {
        "plain.csv": [
            HEADER,
            *valid_lines,
            "",
            "   ",
            HEADER,
            *wrong_field_count_lines,
            *invalid_field_lines,
            "1,2,3",
        ],
        "_hidden/a b+c%20=é*.csv": [
            f"{BYTE_ORDER_MARK}{HEADER}",
            f"{BYTE_ORDER_MARK}1,2,3,4",
            "5,6,1.0,7",
        ],
        "007": ["", ""],
        "": ["8,9,2.0,1"],
    }
    return [
        (file_name, line_number, line)
        for file_name, lines in files.items()
        for line_number, line in enumerate(lines, 1)
    ]


def make_social_edges():
    """Return edges with many tied shortest paths: bridged triangles, a chain, a ring, a star, a grid, a clique and a biclique."""
    bridged = [
        tuple(pair) for pair in ("ab", "ac", "bc", "bd", "de", "df", "dg", "ef", "fg")
    ]
    chain = pairwise(
        [
            "",
            " ",
            "Z",
            "z",
            "é",
            "\N{FULLWIDTH LATIN SMALL LETTER A}",
            "\N{GRINNING FACE}",
            "10",
            "9",
        ]
    )
    ring = [(f"r{i}", f"r{(i + 1) % 6}") for i in range(6)]
    star = [("hub", f"s{i}") for i in range(12)]
    grid = [
        (f"g{x}{y}", f"g{x + dx}{y + 1 - dx}")
        for x in range(3)
        for y in range(4)
        for dx in (0, 1)
    ]
    clique = list(combinations(["k1", "k2", "k3", "k4"], 2))
    biclique = list(product(["l1", "l2"], ["m1", "m2", "m3", "m4"]))
    return [
        *bridged,
        *chain,
        *ring,
        *star,
        *grid,
        *clique,
        *biclique,
        ("k1", "l1"),
        ("p1", "p2"),
    ]


def people():
    rng = random.Random(3)
    ids = sorted(
        {vertex for edge in make_social_edges() for vertex in edge}
        | {"alone", "self", "beside null"}
    )
    return [
        (
            id_,
            rng.choice([None, "", " Pat ", "Zoë"]),
            rng.choice([None, -1, 17, 18, 40, 40, 999]),
        )
        for id_ in ids
    ]


def friendships():
    rng = random.Random(4)
    edges = [
        rng.choice([(a, b), (b, a)])
        for a, b in make_social_edges()
        for _ in range(rng.randint(1, 3))
    ]
    edges += [
        ("self", "self"),
        ("a", "a"),
        ("beside null", None),
        (None, "a"),
        (None, None),
        (None, None),
    ]
    edges += [
        ("A", "b"),
        ("a ", "b"),
        ("nobody", "nobody"),
        ("alone", "nobody"),
        ("nobody", "p1"),
    ]
    edges += [("hub", "s0")] * (len(edges) // 2)
    rng.shuffle(edges)
    return [
        (
            *edge,
            rng.choice(["friend", "friend", "Friend", "friend ", "family", "", None]),
        )
        for edge in edges
    ]


def edge_removals():
    existing_edges = [
        ("b", "a"),
        ("a", "b"),
        ("s3", "hub"),
        ("s3", "hub"),
        ("p2", "p1"),
        (" ", ""),
    ]
    return [*existing_edges, ("a", "g"), ("a", "a"), (None, "b"), ("D", "e")]


def build_all_tables():
    builders = (
        ratings,
        rating_feed,
        score_requests,
        rating_lines,
        people,
        friendships,
        edge_removals,
    )
    return {builder.__name__: builder() for builder in builders}
