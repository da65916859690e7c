"""Builders for small test input tables. All rows, including the malformed ones, are synthetic."""

import json
import random
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from playmart.sources.inputs import SCHEMAS
from playmart.sources.staged_exports import LOOKUP_TABLES

START = datetime(2025, 3, 3, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}

Rows = list[dict]


def write_inputs(
    data_dir: Path, part: str = "part-0", **tables: Iterable[Mapping]
) -> str:
    """Write a Parquet part file to each given input table in `data_dir`.

    Omitted tables are created empty if they don't exist, and omitted columns are null.
    """
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            (column, _ARROW_TYPES[dtype])
            for column, dtype in map(str.split, ddl.split(","))
        )
        path = data_dir / f"{name}.parquet"
        if name in tables or not path.exists():
            path.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                pa.Table.from_pylist(list(tables.get(name, [])), schema),
                path / f"{part}.parquet",
            )
    return str(data_dir)


def make_response_payload(*achievements: object) -> str:
    """Build a JSON API response body containing the given achievements."""
    return json.dumps({"achievementpercentages": {"achievements": achievements}})


def make_csv_record(*fields: object) -> str:
    """Serialize the fields as one CSV record with minimal quoting."""
    texts = ["" if field is None else str(field) for field in fields]
    return ",".join(
        '"' + text.replace('"', '""') + '"' if set(text) & set(',"\r\n') else text
        for text in texts
    )


def make_staging_tables(
    *exports: Mapping[str, Iterable[str | None]]
) -> dict[str, Rows]:
    """Build the two staging tables. Each export maps table names to CSV records; exports are numbered from 1."""
    tables: dict[str, Rows] = {"staged_records": [], "staged_lookups": []}
    for export_no, export in enumerate(exports, start=1):
        for name, records in export.items():
            rows = tables[
                "staged_lookups" if name in LOOKUP_TABLES else "staged_records"
            ]
            for text in records:
                rows.append(
                    {
                        "record_id": len(rows) + 1,
                        "export_no": export_no,
                        "table_name": name,
                        "csv_text": text,
                    }
                )
    return tables


TEXTS = [
    None,
    "",
    "[]",
    "null",
    "N/A",
    "None",
    "NaN",
    "NA",
    "none",
    " N/A",
    "Unknown",
    "NULL",
    "#N/A",
    " padded ",
    "#1",
    'One,\n"two"',
    "back\\slash\\",
    '\\"',
    '"',
    '""',
    "a\r\nb",
    "a\rb",
    "\ttab",
    "工房 🎲",
    "{not json",
    "x" * 60_000 + '"',
]
PLACEHOLDERS = [
    None,
    "",
    "  ",
    " N/A ",
    "\tnone",
    "NA",
    "nan",
    "[]",
    "Null",
    "\xa0n/a　",
]
GENRES = (
    ["Action"] * 6
    + ["Indie"] * 4
    + ["RPG"] * 3
    + [
        "action",
        " Action",
        "a",
        "B",
        "Hack, Slash",
        "ＲＰＧ",
        "🎲",
        "Unknown",
    ]
)
COMPANIES = [
    "Acme",
    " Acme",
    "Acme ",
    "ACME",
    "Unknown",
    "???",
    "!!",
    "Lantern Works",
    "Lantern Work",
    "Lantern Forks",
    "lanternforks",
    "Lantern Fork",
    "Seven Up",
    "Seven Ups",
    "Seven Ops",
    "İzmir Oyun",
    "ΟΔΥΣΣΕΥΣ",
    "𝒜𝒜 Studios",
    "𝒜𝒞 Studios",
    'Q "and", A',
]
RELEASES = [
    "Oct 21, 2008",
    "October 21, 2008",
    "2008-10-21",
    "oct 01, 2008",
    "OCT 2008",
    "May 3, 2020",
    "Feb 29, 2020",
    "Dec 31, 2021",
    "Jan 1, 2022",
    "Jan 1, 2023",
    "MARCH 4, 2024",
    "Oct 10, 1582",
    "Dec 31, 9999",
    "Feb 29, 2021",
    "Apr 31, 2019",
    "2021-13-01",
    "Jan 1, 0000",
    "Sept 3, 2020",
    "November 2026",
    " Mar 4, 2018",
    "Mar 4, 2018\n",
    "2008-1-2",
    "2027",
    "soon",
    "N/A",
    "",
    None,
]
PRICES = [
    None,
    -1.0,
    0.0,
    0.0,
    0.1,
    4.99,
    5.0,
    9.99,
    10.0,
    19.99,
    20.0,
    39.99,
    40.0,
    1e7,
]
COUNTS = [None, -3, 0, 0, 0, 1, 7, 10, 500, 2**31 - 1]
NUMBER_TEXTS = [
    "17",
    "17.0",
    "+5",
    "-0",
    "7.5",
    "1e2",
    ".5",
    "NaN",
    "Infinity",
    "1e999",
    "4,99",
    "17+",
    " 3",
    "0x1F",
    "1d",
    "",
]
HOT_GAME = 917


class _RandomSampler(random.Random):
    def names(self, pool: list[str]) -> list[str | None] | None:
        if self.random() < 0.08:
            return None
        return [
            self.choice(PLACEHOLDERS if self.random() < 0.15 else pool)
            for _ in range(self.randrange(5))
        ]

    def instant(self) -> datetime:
        """Sample a timestamp from a coarse grid to produce ties and hit hour, window and day boundaries."""
        jitter_us = self.choice([0, 0, 0, 1, -1, 600_000_000])
        return START + timedelta(
            days=self.randrange(-1, 17),
            hours=self.choice([0, 0, 1, 6, 12, 18]),
            microseconds=jitter_us,
        )

    def game(self, ids: list[int]) -> int:
        return HOT_GAME if self.random() < 1 / 3 else self.choice([*ids, 5_000_000_001])

    def measures(self) -> dict:
        counts = {
            name: self.choice(COUNTS)
            for name in ("achievements", "peak_ccu", "average_playtime_forever")
        }
        return {
            "price": self.choice(PRICES),
            "discount": self.choice([None, 0.0, 0.0, 35.0, 50.0, 120.0]),
            **counts,
        }

    def with_repeats(self, rows: Rows) -> Rows:
        rows = rows + self.choices(rows, k=len(rows) // 10) + rows[:1] * 40
        return self.sample(rows, len(rows))


def _make_edge_case_games(rng: _RandomSampler) -> Rows:
    ids = [
        HOT_GAME,
        0,
        -4,
        2**63 - 1,
        -(2**63),
        2**40,
        2**40 - 1,
        2**20,
        *range(1000, 1230),
    ]
    games = []
    for index, game_id in enumerate(ids):
        game = {
            "name": rng.choice(TEXTS) if index % 3 else f"Game {index % 30}",
            "required_age": rng.choice([None, 0, 0, 18]),
            "about_the_game": rng.choice(TEXTS),
            "release_date": rng.choice(RELEASES[: rng.choice([11, None])]),
            "developers": ["Hot House"] if index % 3 == 0 else rng.names(COMPANIES),
            "publishers": rng.names(["Big Publisher"] * 9 + COMPANIES[:5]),
            "genres": rng.names(GENRES),
            "metacritic_score": rng.choice([None, 0, 0, 55, 90]),
            "user_score": rng.choice([None, None, None, 0, 70]),
            "positive": rng.choice(COUNTS),
            "negative": rng.choice(COUNTS),
            "notes": "" if index % 2 else "n",
            **rng.measures(),
        }
        if 150 <= index < 190:
            game |= {
                "developers": [f"Chain {index * 37 % 101:03}"],
                "publishers": [f"Chain {(index + 1) * 37 % 101:03}"],
            }
        if index >= 220:
            game = (
                games[index % 9]
                | {"genres": game["genres"]}
                | ({"price": None} if index % 4 == 0 else {})
            )
        games.append(game | {"game_id": game_id, "source_pos": rng.randrange(-5, 100)})
    return games


def _make_edge_case_documents(rng: _RandomSampler, games: Rows) -> Rows:
    def make_entry(game: Mapping) -> str:
        record = {
            name: value
            for name, value in game.items()
            if name not in ("game_id", "source_pos") and rng.random() < 0.98
        }
        if rng.random() < 0.5:
            record[rng.choice(["price", "peak_ccu", "required_age"])] = rng.choice(
                [*NUMBER_TEXTS, 2**31, 3.0, True, [1], {}]
            )
        if rng.random() < 0.2:
            record[rng.choice(["genres", "developers"])] = rng.choice(
                ["[]", "N/A", "", 3, {}, [f"New {rng.randrange(6)}"]]
            )
        return f'"{rng.choice(["", "", "00"])}{game["game_id"]}": {json.dumps(record, indent=rng.choice([None, 1]))}'

    edge_cases = [
        '"draft-1": {}',
        '"": {}',
        '"1234567890123456789": {}',
        '"12\\n": {}',
        '"٣": {}',
        '"77": {}',
        '"1001": null',
    ]
    edge_cases += [
        '"1002": 7',
        '"1003": [{}]',
        '"78": "{}"',
        '"79": "{\\"name\\": \\"twice encoded\\"}"',
    ]
    bodies: list[str | None] = [
        "{"
        + ",".join([*map(make_entry, rng.choices(games, k=size)), *edge_cases])
        + "}"
        for size in (150, 60, 1)
    ]
    bodies += [
        None,
        "",
        "{}",
        "[]",
        "null",
        '[{"80": {}}]',
        bodies[2][:-9],
        '{"81": {}} trailing',
        '{"82": {}}{"83": {}}',
    ]
    bodies += [
        "{'84': {}}",
        '{"85": {}},{"86": {}}',
        ' \n{"87": {"Name": "wrong case"}}\n',
    ]
    return [
        {"file_id": file_id, "body": body}
        for file_id, body in zip(rng.sample(range(-5, 50), len(bodies)), bodies)
    ]


def _make_edge_case_csv_catalog(rng: _RandomSampler, games: Rows) -> Rows:
    records = [
        None,
        "",
        ",,,,,,",
        "1,2,3,4,5,6",
        "1,2,3,4,5,6,7,8",
        '1000,"",,,,,',
        "999,Stranger,,0,0,,",
    ]
    for game in games:
        fields = [
            game["game_id"],
            game["name"],
            game["release_date"],
            5,
            game["price"],
            "A, B",
            "Action,Indie",
        ]
        if rng.random() < 0.4:
            fields[rng.choice([0, 1, 3, 4])] = rng.choice(NUMBER_TEXTS)
        records.append(make_csv_record(*fields))
    return [
        {"line_id": line_id, "csv_text": text} for line_id, text in enumerate(records)
    ]


def _make_edge_case_responses(rng: _RandomSampler, ids: list[int]) -> Rows:
    percents = [
        0,
        0.375,
        1.005,
        2.675,
        18.125,
        47.5,
        47.5,
        "25.0",
        "1e1",
        "bad",
        "12,5",
        "NaN",
        " 3",
        None,
        True,
        [1],
        {},
    ]
    bad_payloads = [
        None,
        "",
        "<html>",
        "{}",
        "[]",
        make_response_payload(),
        make_response_payload({"percent": 80}, None),
        make_response_payload({"percent": 80}, 7),
    ]
    bad_payloads += [
        make_response_payload({}, "{}"),
        make_response_payload([]),
        make_response_payload({})[:-3],
        make_response_payload({}) + " x",
        f"[{make_response_payload({})}]",
    ]
    bad_payloads += [
        '{"achievementpercentages": []}',
        '{"achievementpercentages": {"achievements": {"percent": 5}}}',
    ]
    rows = []
    for response_id in rng.sample(range(1000), 500):
        achievements = [
            {
                name: value
                for name, value in [
                    ("name", f"A{index}"),
                    ("percent", rng.choice(percents)),
                ]
                if rng.random() < 0.9
            }
            for index in range(rng.choice([1, 1, 2, 6]))
        ]
        status = rng.choice(
            [200] * 8 + [None, 206, 403, 404, 429, 429, 499, 500, 599, 600]
        )
        response = {
            "status": status,
            "body": (
                rng.choice(bad_payloads)
                if rng.random() < 0.25
                else make_response_payload(*achievements)
            ),
        }
        request = {
            "response_id": response_id,
            "game_id": rng.game(ids[:90]),
            "fetched_at": rng.instant(),
        }
        rows.append(
            request
            | response
            | {"error": None if status else rng.choice([None, "timed out"])}
        )
    return rng.with_repeats(rows)


def _make_edge_case_updates(rng: _RandomSampler, ids: list[int]) -> Rows:
    rows = []
    for update_id in rng.sample(range(2000), 700):
        state = rng.measures() | (
            {"price": 5.0, "discount": 50.0} if rng.random() < 0.4 else {}
        )
        change = {
            "update_id": update_id,
            "game_id": rng.game(ids[:60]),
            "changed_at": rng.instant(),
        }
        rows.append(
            change
            | state
            | {
                "received_at": rng.instant(),
                "delisted": rng.random() < 0.15,
                "genres": rng.names(GENRES),
            }
        )
    return rng.with_repeats(rows)


def _make_edge_case_readings(rng: _RandomSampler, ids: list[int]) -> Rows:
    rows = []
    for reading_id in rng.sample(range(5000), 1800):
        observed_at = rng.instant()
        delay = timedelta(
            microseconds=rng.choice([-5, 0, 3_600_000_000, 3_600_000_001, 10**12])
        )
        count = rng.choice(
            [
                None,
                -1,
                0,
                0,
                5,
                9,
                10,
                10,
                20,
                30,
                99,
                100,
                101,
                rng.choice([300, 2**31 - 1]),
            ]
        )
        reading = {
            "reading_id": reading_id,
            "game_id": rng.game([*ids[:25], *ids[-5:]]),
            "player_count": count,
        }
        rows.append(
            reading | {"observed_at": observed_at, "received_at": observed_at + delay}
        )
    return rng.with_repeats(rows)


def make_valid_export(ids: Iterable[int]) -> dict[str, list[str]]:
    """Build an export that satisfies all constraints, using the given IDs as keys in every table."""
    ids = list(ids)
    return {
        "dim_games": [
            make_csv_record(
                key, TEXTS[key // 2 % len(TEXTS)], 0, TEXTS[key % len(TEXTS)]
            )
            for key in ids
        ],
        "dim_genres": [make_csv_record(f"Genre, {key}", key) for key in ids],
        "dim_publishers": [make_csv_record("Acme" + " " * key, key) for key in ids],
        "dim_developers": [make_csv_record(f'"Studio" {key}', key) for key in ids],
        "dim_date": [
            make_csv_record(f"{1990 + key}-02-28", key, 1990 + key, 2, None)
            for key in ids
        ],
        "bridge_game_genres": [
            make_csv_record(key, genre)
            for key in ids
            if key % 5
            for genre in {key, ids[0]}
        ],
        "fact_game_statistics": [
            make_csv_record(
                key,
                ids[0],
                ids[-1] if key % 7 else None,
                f"{ids[0]}.0",
                4.99,
                key // 2,
                None,
                0.35,
                9,
            )
            for key in ids
        ],
        "fact_achievements": [
            make_csv_record(key, "1e1") for key in ids if key % 3 == 0
        ],
    }


def _make_edge_case_exports(rng: _RandomSampler) -> dict[str, Rows]:
    corrupted = make_valid_export(range(20, 50))
    corrupted["dim_games"] += [
        None,
        "",
        "1,2,3",
        "1,2,3,4,5",
        ",No key,0,",
        "21.0,Again,0,",
        "90,Old,2147483648,",
    ]
    corrupted["dim_genres"] += [
        ",91",
        '"",92',
        "NA,93",
        "NA,94",
        " ,95",
        '"Genre, 20",1',
        "Big,9223372036854775808",
    ]
    corrupted["dim_date"] += [
        "2021-02-30,96,2021,2,30",
        "2021-2-3,97,,,",
        " 2021-02-03,98,,,",
    ]
    corrupted["bridge_game_genres"] += ["21,21"] * 30 + [
        ",4",
        ",4",
        "4,",
        ",",
        "999,20",
        "22,999",
        "23,94",
        "x,y",
    ]
    corrupted["fact_game_statistics"] += [
        make_csv_record(*rng.choices(NUMBER_TEXTS, k=9)) for _ in range(40)
    ]
    corrupted["fact_achievements"] += ["999,1", "90,1", "20,NaN", "22,"]
    dimensions_only = {
        name: records
        for name, records in make_valid_export(range(1, 9)).items()
        if name == "dim_genres"
    }
    without_lookups = {
        name: records
        for name, records in make_valid_export(range(1, 6)).items()
        if name not in LOOKUP_TABLES
    }
    tables = make_staging_tables(
        make_valid_export(range(1, 30)),
        make_valid_export(range(60, 66)),
        dimensions_only,
        corrupted,
        without_lookups,
    )
    tables["staged_records"] += [
        {
            "record_id": -1,
            "export_no": 9,
            "table_name": "dim_genres",
            "csv_text": "Misplaced,1",
        },
        {
            "record_id": -2,
            "export_no": 9,
            "table_name": "DIM_GAMES",
            "csv_text": "1,Wrong case,0,",
        },
    ]
    return tables


def make_edge_case_tables(seed: int = 7) -> dict[str, Rows]:
    """Build all eight input tables with nulls, ties, duplicates, extreme values and malformed records.

    Each feed is skewed so that about a third of its rows belong to one game.
    """
    rng = _RandomSampler(seed)
    games = _make_edge_case_games(rng)
    ids = [game["game_id"] for game in games]
    return {
        "raw_games": games,
        "catalog_files": _make_edge_case_documents(rng, games),
        "catalog_csv": _make_edge_case_csv_catalog(rng, games),
        "api_responses": _make_edge_case_responses(rng, ids),
        "game_updates": _make_edge_case_updates(rng, ids),
        "player_counts": _make_edge_case_readings(rng, ids),
        **_make_edge_case_exports(rng),
    }
