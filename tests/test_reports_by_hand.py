"""Tests comparing audits and factor reports with hand-computed results on a few synthetic movies."""

import pytest

from reelgrade.jobs import JOBS
from tests.made_up import (
    JSON_INJECTION_CASES,
    make_companies_json,
    credit,
    make_movie,
    make_rating,
    write_tables,
)
from tests.support import assert_same_rows, run_concurrently

# Preparation yields four rows: film 1 (profits 400 and 300), film 2 (-50) and film 6 (900).
# Film 6 is excluded from the catalog because its production_companies JSON cannot be parsed.
TABLES = {
    "movies": [
        make_movie(
            1, production_companies=make_companies_json("North", "South", "North")
        ),
        make_movie(
            2,
            revenue="50",
            release_date="2009-07-01",
            production_companies=make_companies_json("South"),
        ),
        make_movie(3),
        make_movie(4),
        make_movie(5, title="film  5", revenue="N/A"),
        make_movie(
            6,
            revenue="1e3",
            release_date="2010-07-01",
            production_companies=JSON_INJECTION_CASES[1],
        ),
        make_movie(7, revenue=""),
    ],
    "credits": [
        *map(credit, (1, 2, 4, 5, 6, 8)),
        credit(3, cast_json=JSON_INJECTION_CASES[0]),
    ],
    "ratings": [
        make_rating(1, genres="Drama|War|Drama"),
        make_rating(1, budget="200"),
        make_rating(2, genres="War", content_rating="PG"),
        make_rating(3),
        make_rating(4, budget="1"),
        make_rating(5),
        make_rating(6),
    ],
    "top_grossing": [
        {"title": "Film 1", "distributor": "East", "world_revenue": "300000000"},
        {"title": "Film 2", "distributor": "East", "world_revenue": "100000000"},
        {"title": "Film 4", "distributor": "West", "world_revenue": "600000000"},
        {"title": "Film 6", "distributor": "West", "world_revenue": "900000000"},
    ],
}

# Maps each job name to a filter on its output and the rows expected to match.
EXPECTED = {
    "source_quality_report": (
        "n_missing + n_unusable > 0",
        [
            ("movies", "revenue", 7, 1, 1),
            ("movies", "production_companies", 7, 0, 1),
            ("credits", "cast_json", 7, 0, 1),
        ],
    ),
    "preparation_funnel": (
        "stage_number > 2",
        [
            (3, "ratings", 7),
            (4, "joined_on_id", 6),
            (5, "joined_on_title", 6),
            (6, "complete", 5),
            (7, "budget_above_one", 4),
        ],
    ),
    "rejected_rows": (
        "true",
        [
            (
                "3",
                "Film 3",
                "entry/3",
                "cast_count,first_cast_gender,second_cast_gender",
            ),
            ("4", "Film 4", "entry/4", "low_budget"),
        ],
    ),
    "join_key_audit": (
        "true",
        [
            ("id", "7", 1, 0, 0, "left_only"),
            ("id", "8", 0, 1, 0, "right_only"),
            ("title", "Film 1", 1, 2, 2, "multiplied"),
            ("title", "film  5", 1, 0, 0, "left_only"),
            ("title", "Film 5", 0, 1, 0, "right_only"),
            ("title", "Film 7", 1, 0, 0, "left_only"),
        ],
    ),
    "title_near_misses": ("true", [("film  5", "Film 5", 1, 1)]),
    "profit_by_genre": (
        "true",
        [("Drama", 3, 3, 1600, 1600 / 3, 400), ("War", 2, 1, 350, 175.0, -50)],
    ),
    "profit_by_company": (
        "true",
        [("North", 2, 1, 2, 700, "1"), ("South", 3, 2, 2, 650, "1")],
    ),
    "profit_by_release_period": (
        "true",
        [
            ("2009-7", 2009, 7, 1, 100, 50, 0.0),
            ("2009-12", 2009, 12, 2, 300, 1000, 1.0),
            ("2009", 2009, None, 3, 400, 1050, 2 / 3),
            ("2010-7", 2010, 7, 1, 100, 1000, 1.0),
            ("2010", 2010, None, 1, 100, 1000, 1.0),
            ("all", None, None, 4, 500, 2050, 0.75),
        ],
    ),
    "revenue_by_distributor": (
        "true",
        [("East", 2, 400_000_000, 0.4, 1, 2), ("West", 1, 600_000_000, 0.6, 3, 3)],
    ),
    "grade_by_factor": (
        "factor = 'content_rating'",
        [
            *(("content_rating", "R", grade, 1, 1 / 3) for grade in "ABC"),
            ("content_rating", "PG", "D", 1, 1.0),
        ],
    ),
}


@pytest.fixture(scope="module")
def reports(spark, tmp_path_factory):
    input_dir = write_tables(tmp_path_factory.mktemp("by_hand"), **TABLES)
    return run_concurrently(
        lambda name: JOBS[name](spark, input_dir).where(EXPECTED[name][0]).collect(),
        EXPECTED,
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_hand_computed_rows(reports, name):
    assert_same_rows(reports[name].result(), EXPECTED[name][1])
