"""DuckDB SQL equivalents of the ``parsing`` jobs, plus shared column parsing expressions."""


def text(column: str) -> str:
    return f"nullif({column}, '')"


def parse_number(column: str, sql_type: str = "INTEGER") -> str:
    is_decimal = (
        rf"regexp_full_match({column}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')"
    )
    truncated = f"trunc(try_cast(trim({column}) AS DECIMAL(38, 18)))"
    return f"CASE WHEN {is_decimal} THEN try_cast({truncated} AS {sql_type}) END"


def parse_numbers(*columns: str, sql_type: str = "INTEGER") -> str:
    return ", ".join(
        f"{parse_number(column, sql_type)} AS {column}" for column in columns
    )


def texts(*columns: str) -> str:
    return ", ".join(f"{text(column)} AS {column}" for column in columns)


def json_array(column: str) -> str:
    is_array = rf"json_valid({column}) AND regexp_matches({column}, '^\s*\[')"
    return f"CASE WHEN {is_array} THEN {column} END"


def _date_part(start: int, length: int) -> str:
    part = f"substr(release_date, {start}, {length})"
    return rf"CASE WHEN regexp_full_match({part}, ' *[+-]?\d+ *') THEN try_cast({part} AS INT) END"


def _gender(position: int) -> str:
    json_args = f"{json_array('cast_json')}, '$[{position}].gender'"
    code = f"try_cast(json_extract_string({json_args}) AS INTEGER)"
    return f"CASE WHEN json_type({json_args}) IN ('BIGINT', 'UBIGINT') THEN nullif({code}, 0) END"


YEAR = _date_part(1, 4)
MONTH = _date_part(6, 2)
RATINGS_TITLE = f"string_split({text('movie_title')}, chr(160))[1]"
COMPANY_LIST = f"json_extract_string({json_array('production_companies')}, '$[*].name')"
COMPANY_NAMES = f"""
    CASE WHEN {COMPANY_LIST} IS NOT NULL THEN coalesce(array_to_string({COMPANY_LIST}, '|'), '') END
"""
CREDIT_SUMMARY_COLUMNS = f"""
    json_array_length({json_array("cast_json")})::INTEGER AS cast_count,
    json_array_length({json_array("crew_json")})::INTEGER AS crew_count,
    {_gender(0)} AS first_cast_gender,
    {_gender(1)} AS second_cast_gender
"""

PARSE_MOVIES = f"""
SELECT {texts("id", "title")}, {YEAR} AS release_year, {MONTH} AS release_month,
       {parse_numbers("revenue", sql_type="BIGINT")}, {parse_numbers("vote_average", "popularity")},
       {COMPANY_NAMES} AS company_names,
       replace(company_names, '/', '') AS company_names_no_slash
FROM movies
"""

PARSE_CREDITS = f"SELECT {texts('movie_id')}, {CREDIT_SUMMARY_COLUMNS} FROM credits"

PARSE_RATINGS = f"""
SELECT {RATINGS_TITLE} AS title, string_split({text("genres")}, '|') AS genre_list,
       {texts("content_rating")}, {parse_numbers("budget", sql_type="BIGINT")},
       {parse_numbers("duration", "imdb_score", "cast_total_facebook_likes", "movie_facebook_likes")},
       {parse_numbers("num_user_for_reviews", "num_voted_users")}
FROM ratings
"""
