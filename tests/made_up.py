"""Source table builders for tests. All movies, people and malformed values are synthetic."""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from reelgrade.sources.schemas import SCHEMAS

NBSP = "\N{NO-BREAK SPACE}"
# Invalid JSON arrays that could parse as valid if interpolated into a larger JSON document.
JSON_INJECTION_CASES = [
    '[{"gender":1},{"gender":1}]}] junk',
    '[{"name":"a"}],"x":1',
    '7,"items":[{"gender":2,"name":"z"},{"gender":1}]',
    '[{"gender":1},{"gender":1}],[{"_seal":"0"}]] junk',
]
_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_people_json(*genders) -> str:
    return json.dumps([{"name": "Some One", "gender": gender} for gender in genders])


def make_companies_json(*names) -> str:
    return json.dumps([{"name": name, "id": 1} for name in names])


def make_movie(number, **changes) -> dict:
    return {
        "id": str(number),
        "title": f"Film {number}",
        "release_date": "2009-12-10",
        "revenue": "500",
        "vote_average": "6.5",
        "popularity": "12.25",
        "production_companies": make_companies_json("Studio"),
        **changes,
    }


def credit(number, **changes) -> dict:
    return {
        "movie_id": str(number),
        "cast_json": make_people_json(2, 1),
        "crew_json": make_people_json(0),
        **changes,
    }


def make_rating(number, **changes) -> dict:
    return {
        "movie_title": f"Film {number}{NBSP}",
        "genres": "Drama",
        "content_rating": "R",
        "budget": "100",
        "imdb_score": "7.9",
        "cast_total_facebook_likes": "30",
        "num_user_for_reviews": "4",
        "num_voted_users": "200",
        "movie_facebook_likes": "0",
        "duration": "95",
        "title_year": "2009",
        "movie_imdb_link": f"entry/{number}",
        **changes,
    }


def make_submission(number, day=0, **changes) -> dict:
    metadata = {
        "submission_id": number,
        "submitted_at": datetime(2024, 1, 1, 23) + timedelta(day),
    }
    return {
        **make_movie(number),
        **credit(number),
        **make_rating(number),
        **metadata,
        **changes,
    }


def update(update_id, number, day=0, **changes) -> dict:
    metadata = {
        "update_id": update_id,
        "updated_at": datetime(2024, 1, 1) + timedelta(day),
    }
    return {**make_movie(number), **metadata, **changes}


def add_file(folder, table: str, rows) -> None:
    """Append a Parquet part file to a table, ignoring keys that are not in its schema."""
    fields = [
        (field.name, _ARROW_TYPES[field.dataType.simpleString()])
        for field in SCHEMAS[table]
    ]
    table_dir = Path(folder) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(
        pa.Table.from_pylist(list(rows), pa.schema(fields)), table_dir / file_name
    )


def write_tables(folder, **tables) -> str:
    """Write all six source tables. Tables that are not provided are written empty."""
    for table in SCHEMAS:
        add_file(folder, table, tables.get(table, []))
    return str(folder)


def make_matching_rows(profits) -> dict:
    """Build matching movie, credit and rating rows for each profit, with IDs starting at 0."""
    return {
        "movies": [
            make_movie(number, revenue=str(100 + profit))
            for number, profit in enumerate(profits)
        ],
        "credits": [credit(number) for number in range(len(profits))],
        "ratings": [make_rating(number) for number in range(len(profits))],
    }


def make_dirty_rows(n_movies: int = 150) -> dict:
    """Generate tables with ties, duplicate rows and keys, a skewed title and malformed values."""
    rng = random.Random(1)

    def maybe_corrupt(clean_value, *dirty_values):
        return (
            clean_value
            if rng.random() < 0.96
            else rng.choice([None, "", *dirty_values])
        )

    def random_amount(step, max_steps):
        value = step * rng.randint(0, max_steps)
        formatted = rng.choice(
            ["{}", "{}", " {} ", "{}.9", "+{}", "{}0e-1", "{}.E0"]
        ).format(value)
        return maybe_corrupt(
            formatted,
            "N/A",
            "NaN",
            "1,200",
            "$5",
            "7.1/10",
            "-7.9",
            "3000000000",
            "1e30",
        )

    def maybe_corrupt_json(text):
        return maybe_corrupt(
            text, text[:-2], "[]", "[{}, {}]", '{"status": "missing"}', f"{text} x", "7"
        )

    def random_people_json():
        genders = [
            maybe_corrupt(rng.choice([1, 2]), 0, "2", 1.5)
            for _ in range(rng.randint(2, 5))
        ]
        return maybe_corrupt_json(make_people_json(*genders))

    def random_movie_fields(number):
        names = [
            "A/S",
            'The "Best"',
            "",
            None,
            "Ciné",
            "x|y",
            f"Small {rng.randint(0, 20)}",
        ]
        date = f"{rng.randint(2001, 2006)}-{rng.randint(1, 13):02d}-01"
        return {
            "id": maybe_corrupt(str(number), f"0{number}", "draft", str(number - 1)),
            "title": maybe_corrupt(
                f"Film {number}", f"film  {number}", f"Film{NBSP}{number}", "Film 2"
            ),
            "release_date": maybe_corrupt(date, "2009", "TBA", "10/12/2009"),
            "revenue": random_amount(40_000_000, 12),
            "vote_average": random_amount(1, 9),
            "popularity": random_amount(1, 300),
            "production_companies": maybe_corrupt_json(
                make_companies_json(*rng.choices(names, k=rng.randint(0, 3)))
            ),
        }

    def random_rating_fields(*extra_categories):
        genres = [
            "Drama",
            "Drama",
            "Comedy",
            "War",
            "",
            " War",
            "it's ${x}",
            "É",
            *extra_categories,
        ]
        ratings = ["R", "R", "PG", "R ", "r", "\U0001f3ac", "Ｇ", *extra_categories]
        return {
            "genres": maybe_corrupt("|".join(rng.choices(genres, k=rng.randint(1, 4)))),
            "content_rating": maybe_corrupt(rng.choice(ratings)),
            "budget": maybe_corrupt(random_amount(20_000_000, 8), "1", "2"),
            "imdb_score": random_amount(1, 9),
            "cast_total_facebook_likes": random_amount(7, 10_000),
            "num_voted_users": random_amount(1, 60),
            "duration": maybe_corrupt("95", "95 min"),
            "title_year": maybe_corrupt(str(rng.randint(2001, 2006)), "2003.0"),
        }

    def random_skewed_movie_id():
        return 1 if rng.random() < 1 / 3 else rng.randint(2, n_movies + 20)

    def make_dirty_rating(number):
        title_variants = (
            f"FILM {number}",
            f"Film {number} {NBSP}",
            f"{NBSP}Film",
            f"Film {number}",
        )
        title = maybe_corrupt(f"Film {number}{NBSP} ", *title_variants)
        return make_rating(number, movie_title=title, **random_rating_fields())

    def make_top_grossing_row(number):
        distributor = maybe_corrupt(rng.choice(["North", "North", "South", "south"]))
        revenue = random_amount(100_000_000, 25)
        return {
            "title": f"Film {number}",
            "distributor": distributor,
            "world_revenue": revenue,
        }

    movie_ids = range(2, n_movies)
    tables = {
        "movies": [
            make_movie(1, revenue="0"),
            *(make_movie(n, **random_movie_fields(n)) for n in movie_ids),
        ],
        "credits": [
            credit(1),
            credit("draft"),
            credit(""),
            *(
                credit(
                    n, cast_json=random_people_json(), crew_json=random_people_json()
                )
                for n in movie_ids
            ),
        ],
        "ratings": [
            make_dirty_rating(random_skewed_movie_id()) for _ in range(4 * n_movies)
        ],
        "top_grossing": [
            make_top_grossing_row(number) for number in range(1, n_movies, 2)
        ],
        "submissions": [
            make_submission(
                n,
                rng.randint(0, 3),
                cast_json=random_people_json(),
                **random_rating_fields("New", "Drama"),
            )
            for n in movie_ids
        ],
        "movie_updates": [
            update(
                n, 0, rng.randint(0, 3), **random_movie_fields(random_skewed_movie_id())
            )
            for n in movie_ids
        ],
    }
    return {
        name: rows + rng.sample(rows, len(rows) // 10) for name, rows in tables.items()
    }
