"""Six synthetic games and their hand-computed warehouse tables. Game IDs are deliberately out of order."""

import json
from datetime import date

from tests.inputs import START, make_response_payload

_FIELDS = (
    "name required_age about_the_game release_date developers publishers genres "
    "price achievements average_playtime_forever discount peak_ccu"
).split()

_RECORDS = {
    30: (
        "Alpha",
        0,
        'One,\n"two"',
        "Oct 21, 2008",
        ["Zeta", "Acme"],
        ["Pub B"],
        ["RPG", "Action"],
        10.0,
        4,
        120,
        50,
        900,
    ),
    10: (
        "Beta",
        18,
        "",
        "Feb 3, 2021",
        [" N/A ", "Acme"],
        [],
        ["Action"],
        0.0,
        0,
        0,
        0,
        500,
    ),
    20: ("N/A", 0, "none", "soon", [], ["Pub A"], [], 5.0, 1, 30, "35", 500),
    40: (
        "Twin",
        0,
        "x",
        "Oct 21, 2008",
        ["Zeta"],
        ["Pub A"],
        ["Indie"],
        2.0,
        0,
        0,
        0,
        0,
    ),
    50: (
        "Twin",
        0,
        "y",
        "Oct 21, 2008",
        ["Zeta"],
        ["Pub A"],
        ["Action", "\tnone"],
        2.0,
        0,
        0,
        0,
        0,
    ),
    60: (
        "Gamma",
        12,
        "z",
        "Dec 31, 2019",
        [" Acme"],
        None,
        ["RPG"],
        20.0,
        2,
        60,
        0,
        700,
    ),
}

DOCUMENT = json.dumps(
    {game_id: dict(zip(_FIELDS, values)) for game_id, values in _RECORDS.items()},
    indent=2,
)

# Only the top four games by peak concurrent users are looked up.
TOP = 4
_RESPONSES = {
    30: (
        200,
        make_response_payload(
            {"percent": 47.5}, {"percent": "25.0"}, {"percent": "bad"}, {}
        ),
    ),
    60: (429, None),
    10: (403, None),
    20: (200, make_response_payload({"percent": 80})),
}

INPUTS = {
    "catalog_files": [{"file_id": 1, "body": DOCUMENT}],
    "api_responses": [
        {
            "response_id": game_id,
            "game_id": game_id,
            "fetched_at": START,
            "status": status,
            "body": body,
        }
        for game_id, (status, body) in _RESPONSES.items()
    ],
}

EXPECTED_TABLES = {
    "dim_games": [
        (30, "Alpha", 0, 'One,\n"two"'),
        (10, "Beta", 18, "Unknown"),
        (20, "Unknown", 0, "none"),
        (40, "Twin", 0, "x"),
        (50, "Twin", 0, "y"),
        (60, "Gamma", 12, "z"),
    ],
    "dim_genres": [(1, "Action"), (2, "Indie"), (3, "RPG"), (4, "Unknown")],
    "dim_publishers": [(1, "Pub B"), (2, "Unknown"), (3, "Pub A")],
    "dim_developers": [(1, "Zeta"), (2, "Acme"), (3, "Unknown"), (4, " Acme")],
    "dim_date": [
        (1, date(2008, 10, 21), 2008, 10, 21),
        (2, date(2021, 2, 3), 2021, 2, 3),
        (3, date(2019, 12, 31), 2019, 12, 31),
    ],
    "bridge_game_genres": [
        (30, 3),
        (30, 1),
        (10, 1),
        (20, 4),
        (40, 2),
        (50, 1),
        (60, 3),
    ],
    "fact_game_statistics": [
        (30, 1, 1, 1, 10.0, 4, 900, 120, 0.5),
        (10, 2, 2, 2, 0.0, 0, 500, 0, 0.0),
        (20, 3, 3, None, 5.0, 1, 500, 30, 0.35000000000000003),
        (40, 1, 3, 1, 2.0, 0, 0, 0, 0.0),
        (50, 1, 3, 1, 2.0, 0, 0, 0, 0.0),
        (60, 4, 2, 3, 20.0, 2, 700, 60, 0.0),
    ],
    "fact_achievements": [(30, 18.12), (10, 0.0), (20, 80.0)],
}

# The game with no valid release date is excluded, and the two "Twin" games are aggregated into one row.
EXPECTED_DASHBOARD = [
    (
        "Alpha",
        "Zeta",
        "Pub B",
        date(2008, 10, 21),
        2008,
        10,
        21,
        "Action, RPG",
        10.0,
        4,
        900,
        120,
        0.5,
        18.12,
    ),
    (
        "Beta",
        "Acme",
        "Unknown",
        date(2021, 2, 3),
        2021,
        2,
        3,
        "Action",
        0.0,
        0,
        500,
        0,
        0.0,
        0.0,
    ),
    (
        "Twin",
        "Zeta",
        "Pub A",
        date(2008, 10, 21),
        2008,
        10,
        21,
        "Action, Indie",
        2.0,
        0,
        0,
        0,
        0.0,
        None,
    ),
    (
        "Gamma",
        " Acme",
        "Unknown",
        date(2019, 12, 31),
        2019,
        12,
        31,
        "RPG",
        20.0,
        2,
        700,
        60,
        0.0,
        None,
    ),
]

EXPECTED_RANKINGS = {
    "genre_view": [
        ("RPG", 2, 15.0, 1600, 18.12, 1),
        ("Action", 3, 4.0, 1400, 9.06, 2),
        ("Unknown", 1, 5.0, 500, 80.0, 3),
        ("Indie", 1, 2.0, 0, None, 4),
    ],
    "popularity_view": [
        (1, "Alpha", 900, 120, 10.0),
        (2, "Gamma", 700, 60, 20.0),
        (3, "Beta", 500, 0, 0.0),
        (4, "Unknown", 500, 30, 5.0),
        (5, "Twin", 0, 0, 2.0),
        (6, "Twin", 0, 0, 2.0),
    ],
    "achievements_view": [
        (1, "Unknown", 80.0, 1, 30, 500),
        (2, "Alpha", 18.12, 4, 120, 900),
        (3, "Beta", 0.0, 0, 0, 500),
    ],
}
