"""A small edge-case dataset: nulls, duplicates, ties, extreme ids, skewed keys and malformed lines.

All names, passwords and malformed text are synthetic test data.
"""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matinee import tables
from matinee.tables import Table

HOT_USER, HOT_MOVIE = 42, 7
USER_IDS = [HOT_USER, 0, -5, 2112, 2**40, -(2**63), 2**63 - 1, *range(100, 118)]
MOVIE_IDS = [HOT_MOVIE, 0, -3, 2**35, 2**63 - 1, *range(10, 135)]
UNKNOWN_MOVIE = 999
START_TS = 1_706_745_600

USERNAMES = [
    "kiosk",
    "Kiosk",
    "kiosk ",
    "",
    "zoë",
    "🎬fan",
    *(f"viewer{n}" for n in range(22)),
]
# Hash collisions: "Aa" with "BB", and "AaAa" with "BBBB" and "AaBB". "Aa" hashes to 2112, an existing user id.
NEW_USERNAMES = [
    "Aa",
    "BB",
    "AaAa",
    "BBBB",
    "AaBB",
    "😀",
    "a" * 300,
    "newcomer",
    "latecomer",
]
WORDS = [
    "the",
    "The",
    "harbour",
    "lights",
    "red",
    "naïve",
    "naïve",
    "夜",
    "Ночь",
    "42",
    "½",
    "🎬",
    "a-b",
]
GENRES = [
    "Drama",
    "drama|DRAMA|War",
    "War|Drama",
    "Musical",
    " Science Fiction |Action",
    "Sci-Fi",
    "TV Movie||",
    "Postwar\tComedy",
    "Comédie",
    "Comedy|Romance|Drama",
    "",
    None,
    "|",
]
TAGS = [
    "slow",
    "Slow",
    " slow ",
    "slow burn",
    "a|b",
    "x,y",
    "",
    None,
    "🎬",
    "～",
    "夜",
    "classic",
]
SCORES = [
    0.5,
    1.0,
    2.5,
    3.0,
    3.0,
    3.25,
    3.5,
    4.0,
    4.5,
    5.0,
    5.25,
    0.25,
    0.0,
    -1.0,
    10.0,
]
TIMESTAMPS = [
    None,
    0,
    -1,
    START_TS - 1,
    START_TS,
    START_TS,
    START_TS - 40 * 86_400,
    START_TS * 1000,
]
INTEGER_STRINGS = [
    "+7",
    "007",
    " 12\t",
    "\x0012\x1f",
    "-3",
    str(2**63 - 1),
    str(2**63),
    "",
    "1.0",
    "1e3",
    "٣",
    "1 2",
    "-",
]
DECIMAL_STRINGS = [
    "4",
    ".5",
    "4.",
    "4.5E0",
    "-1e-1",
    " +3.5\x01",
    "",
    ".",
    "NaN",
    "Infinity",
    "4d",
    "1e999",
    "0x1p2",
]

RowsByTable = dict[Table, list[tuple]]


def generate_edge_case_tables(seed: int = 1) -> RowsByTable:
    """Generate rows for all twelve input tables."""
    rng = _RandomDataGenerator(seed)
    return (
        _generate_base_tables(rng)
        | _generate_event_tables(rng)
        | _generate_import_tables(rng)
        | _generate_model_tables(rng)
    )


def write_tables(data_dir: Path, rows_by_table: RowsByTable) -> str:
    """Write each table to ``<name>.parquet`` and return the directory path."""
    for table, table_rows in rows_by_table.items():
        write_parquet(data_dir / f"{table.name}.parquet", table, table_rows)
    return str(data_dir)


def write_parquet(path: Path, table: Table, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file using the table's schema. Loaded tags have no ``seq`` column."""
    ddl = (
        table.schema.removesuffix(", seq bigint")
        if table is tables.TAGS
        else table.schema
    )
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


class _RandomDataGenerator(random.Random):
    def user(self) -> int:
        return HOT_USER if self.random() < 1 / 3 else self.choice(USER_IDS[:-4])

    def movie(self) -> int:
        return (
            HOT_MOVIE
            if self.random() < 1 / 3
            else self.choice([UNKNOWN_MOVIE, *MOVIE_IDS[:70]])
        )

    def text(self, max_words: int) -> str:
        words = [
            self.choice(WORDS) if self.random() < 0.6 else f"w{self.randrange(25)}"
            for _ in range(max_words)
        ]
        return " ".join(words[: self.randint(0, max_words)])

    def or_null(self, value):
        return None if self.random() < 0.08 else value

    def or_odd(self, value, edge_cases: list[str]) -> str:
        return self.choice(edge_cases) if self.random() < 0.12 else str(value)

    def line(self, separator: str, fields: list[str]) -> str:
        return separator.join(
            self.choices(
                [fields, fields[:-1], [*fields, "extra"], [" \t"]], [20, 1, 1, 1]
            )[0]
        )

    def rating_fields(self) -> list[str]:
        ts = self.choice(
            [START_TS + self.randrange(-70, 70) * 86_400] * 9
            + [-5, 253_402_300_799, 253_402_300_800]
        )
        ids = [
            self.or_odd(self.user(), INTEGER_STRINGS),
            self.or_odd(self.movie(), INTEGER_STRINGS),
        ]
        return [
            *ids,
            self.or_odd(self.choice(SCORES), DECIMAL_STRINGS),
            self.or_odd(ts, INTEGER_STRINGS),
        ]


def _generate_base_tables(rng: _RandomDataGenerator) -> RowsByTable:
    def make_movie(mid: int) -> tuple:
        if mid % 3 == 1 and mid != HOT_MOVIE:
            return (
                mid,
                "Stock title",
                "the red lights",
                "90",
                "2001-01-01",
                "2000",
                "en",
                "Drama",
                "A",
                "B",
            )
        release_date = rng.choice(
            ["2024-01-05", "2024-01-05", " 2030", "May 1999", "", None, "1999-12-31"]
        )
        texts = [rng.or_null(rng.text(n)) for n in (3, 40, 4, 2)]
        return (
            mid,
            *texts[:2],
            None,
            release_date,
            "",
            "en",
            rng.choice(GENRES),
            *texts[2:],
        )

    preferences = [
        None,
        [],
        ["Science fiction"],
        ["drama"],
        [None, "War"],
        ["Tv movie", "Music", "Drama"],
        [" War"],
    ]
    accounts = zip(USERNAMES, [HOT_USER, HOT_USER, -5, *USER_IDS])
    return {
        tables.MOVIES: [make_movie(mid) for mid in MOVIE_IDS],
        tables.USERS: [
            (
                name,
                uid,
                rng.choice([True, False, None]),
                preferences[n % 7],
                rng.choice(TIMESTAMPS),
            )
            for n, (name, uid) in enumerate(accounts)
        ],
        tables.RATINGS: [
            (
                rng.user(),
                rng.movie(),
                rng.or_null(rng.choice(SCORES)),
                rng.choice(TIMESTAMPS),
            )
            for _ in range(330)
        ]
        + [(USER_IDS[-1], HOT_MOVIE, None, None)],
        tables.TAGS: [
            (rng.user(), rng.movie(), rng.choice(TAGS), rng.choice(TIMESTAMPS))
            for _ in range(150)
        ],
    }


def _generate_event_tables(rng: _RandomDataGenerator) -> RowsByTable:
    def make_rating_event(seq: int) -> tuple:
        ts = START_TS + (seq // 40 - rng.choice([0, 0, 0, 15])) * 86_400
        uid = rng.user() if seq < 500 else rng.choice([HOT_USER, *USER_IDS[:8], 555])
        return (seq, uid, rng.movie(), rng.choice(SCORES), ts)

    def make_log_line() -> str | None:
        rating_line = f"INFO : MOVIE_RATING_PREFIX:{rng.line('|', rng.rating_fields())}"
        edge_cases = [
            None,
            "",
            "noise",
            "MOVIE_RATING_PREFIX:",
            rating_line.lower(),
            rating_line + rating_line,
            rating_line + "\r\n",
        ]
        return rating_line if rng.random() < 0.8 else rng.choice(edge_cases)

    def make_change_request(seq: int) -> tuple:
        actions = [
            "register",
            "pref",
            "newtag",
            "remove_user",
            "remove_tag",
            "remove_rating",
            "remove_movie",
            "other",
        ]
        action = rng.choices(actions, [8, 8, 10, 4, 8, 5, 1, 1])[0]
        mid = rng.choice(MOVIE_IDS[1:40]) if action == "remove_movie" else rng.movie()
        genres = rng.choice(["Drama,War", "", ",", " War,,War", "Science fiction"])
        arguments = [
            rng.choice(USERNAMES[:6] + NEW_USERNAMES),
            rng.user(),
            mid,
            rng.choice(TAGS),
            genres,
        ]
        return (
            seq,
            action,
            *map(rng.or_null, arguments),
            START_TS + rng.randrange(-5, 22) * 86_400,
        )

    def make_page_request(request_id: int) -> tuple:
        route = rng.choice(
            [
                "info",
                "tag",
                "same",
                "mytag",
                "login",
                "search",
                "search",
                "genres",
                "genres",
            ]
        )
        genre = rng.choice(
            [
                "drama",
                " DRAMA ",
                "darma",
                "dram",
                "tv",
                "tw",
                "wr",
                "comedie",
                "science fiction",
                " ",
            ]
        )
        query = genre if route == "genres" else rng.text(5)
        arguments = [
            rng.choice(USERNAMES[:5] + ["nobody"]),
            rng.movie(),
            query,
            rng.choice([-1, 0, 1, 6, 2**31 - 1]),
        ]
        return (request_id, route, *map(rng.or_null, arguments), START_TS)

    return {
        tables.RATING_EVENTS: [make_rating_event(seq) for seq in range(0, 900, 3)],
        tables.SERVICE_LOG: [(seq, make_log_line()) for seq in range(0, 800, 2)],
        tables.CHANGE_REQUESTS: [make_change_request(seq) for seq in range(0, 900, 3)],
        tables.PAGE_REQUESTS: [
            make_page_request(request_id) for request_id in range(220)
        ],
    }


def _generate_import_tables(rng: _RandomDataGenerator) -> RowsByTable:
    def make_import_line(file_name: str) -> str:
        uid, mid, score, ts = rng.rating_fields()
        genres = rng.choice(GENRES) or ""
        if file_name == "movies":
            return rng.line(
                "^",
                [
                    mid,
                    f' "{rng.text(2)} ',
                    rng.text(9),
                    "90",
                    "2001",
                    "",
                    "en",
                    genres,
                    "A, B",
                    "",
                ],
            )
        first_flag = rng.or_odd("true", [" FALSE ", "yes", "", "1"])
        fields_by_file = {
            "tags": [uid, mid, rng.choice(TAGS) or "", ts],
            "users": [uid, rng.choice(USERNAMES), "hunter2", first_flag, genres, ts],
        }
        return rng.line(",", fields_by_file.get(file_name, [uid, mid, score, ts]))

    file_names = rng.choices(
        ["movies", "ratings", "tags", "users", "Movies"], [12, 25, 8, 8, 1], k=520
    )
    return {
        tables.IMPORT_LINES: [
            (line_id, name, make_import_line(name))
            for line_id, name in enumerate(file_names)
        ]
    }


def _generate_model_tables(rng: _RandomDataGenerator) -> RowsByTable:
    def make_neighbours(mid: int) -> list[dict] | None:
        neighbour_ids = (
            MOVIE_IDS
            if mid == HOT_MOVIE
            else [HOT_MOVIE, UNKNOWN_MOVIE, *rng.sample(MOVIE_IDS[1:], 25)]
        )
        entries = [
            (neighbour_id, rng.choice([0.6, 0.75, 0.875, -0.5, rng.uniform(0.5, 1)]))
            for neighbour_id in neighbour_ids
        ]
        return {11: None, 12: []}.get(mid, entries)

    centroids = [[rng.gauss(0, 1) for _ in range(50)] for _ in range(3)]

    def make_factors(key: int) -> list[float]:
        if key % 3 == 0:
            return [0.0] * 50 if key % 4 == 0 else centroids[0]
        return [rng.gauss(value, 0.8) for value in rng.choice(centroids)]

    return {
        tables.MOVIE_NEIGHBOURS: [
            (mid, make_neighbours(mid)) for mid in MOVIE_IDS if mid != 13
        ],
        tables.MOVIE_FACTORS: [
            (mid, make_factors(mid))
            for mid in [UNKNOWN_MOVIE, *MOVIE_IDS]
            if mid % 10 != 4
        ],
        tables.USER_FACTORS: [(uid, make_factors(uid)) for uid in USER_IDS[:-8]],
    }
