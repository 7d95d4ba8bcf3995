"""Tests for the scalar functions. All malformed values are synthetic."""

import json
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from reelgrade.functions import labels
from reelgrade.functions.json_arrays import (
    json_genders,
    json_length,
    json_names,
    known_code_at,
)
from reelgrade.functions.literals import literal
from reelgrade.functions.numbers import (
    extract_month,
    checked_sum,
    parse_integer,
    extract_year,
)
from reelgrade.functions.text import clean_title, normalize_title, join_list, split_list
from reelgrade.operators.rows import create_local_dataframe
from tests.made_up import JSON_INJECTION_CASES, NBSP

_DECIMAL_TEXTS = st.from_regex(
    r"\A[+-]?[019]{1,22}(\.[059]{0,25})?([eE]-?[0-3]?[0-9])?\Z"
)
_SCALARS = (
    st.none() | st.booleans() | st.integers(0, 2) | st.text('a"\\[{,é', max_size=3)
)
_RECORDS = st.dictionaries(
    st.sampled_from(["gender", "name"]), _SCALARS | st.lists(_SCALARS)
)

batch_settings = settings(
    max_examples=15, deadline=None, database=None, derandomize=True
)


def evaluate(spark, expression, values, data_type="string"):
    df = create_local_dataframe(
        spark, [(value,) for value in values], f"cell {data_type}"
    )
    return [row[0] for row in df.coalesce(1).selectExpr(expression).collect()]


def assert_evaluates_to(spark, expression, cases, data_type="string"):
    assert dict(zip(cases, evaluate(spark, expression, cases, data_type))) == cases


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def either_mode(request, configure):
    configure({"spark.sql.ansi.enabled": request.param})


def test_parse_integer_truncates_decimal_strings(spark, either_mode):
    cases = {
        "7.9": 7,
        "-7.9": -7,
        " +900.0 ": 900,
        "007": 7,
        "5.": 5,
        "-.5": 0,
        " 2.5E+07 ": 25_000_000,
        "1.2e-05": 0,
        "9007199254740993": 9007199254740993,
        "9223372036854775807.9": 2**63 - 1,
        "-9.223372036854775808e18": -(2**63),
        "7.999999999999999999999999": 7,
        "0.7999999999999999999999999e1": 7,
        "99999999999999999999999e-23": 0,
        "0.000000000000000000000000012e27": 12,
        "0e99": 0,
        "-0.0e10000": 0,
        "1e-999999999": 0,
    }
    assert_evaluates_to(spark, parse_integer("cell"), cases)


def test_parse_integer_returns_null_for_invalid_input_and_overflow(spark, either_mode):
    invalid = [
        None,
        "",
        " ",
        ".",
        "-",
        "e5",
        "1e",
        "N/A",
        "NaN",
        "Infinity",
        "1,200",
        "$5",
        "7.1/10",
    ]
    number_like = ["1d", "0x10", "1_000", "5\n", "\t5", "1 2", "1.2.3", "٣"]
    too_large = [
        "9223372036854775808",
        "1e19",
        "1e999999999",
        "1e2147483647",
        "1e99999999999",
    ]
    assert_evaluates_to(
        spark, parse_integer("cell"), dict.fromkeys(invalid + number_like + too_large)
    )
    int_boundaries = {
        "2147483647.9": 2**31 - 1,
        "2147483648": None,
        "-2147483648": -(2**31),
        "3e9": None,
    }
    assert_evaluates_to(spark, parse_integer("cell", "int"), int_boundaries)


@batch_settings
@given(st.lists(_DECIMAL_TEXTS, min_size=40))
def test_parse_integer_matches_python_decimal(spark, values):
    exact = [int(Decimal(value)) for value in values]
    expected = [number if -(2**63) <= number < 2**63 else None for number in exact]
    assert evaluate(spark, parse_integer("cell"), values) == expected


def test_date_parts_are_extracted_by_position(spark, either_mode):
    date_parts_expr = f"array({extract_year('cell')}, {extract_month('cell')})"
    cases = {
        "2009-12-10": [2009, 12],
        "2009-13-45": [2009, 13],
        "2009": [2009, None],
        "10/12/2009": [None, None],
        "TBA": [None, None],
        "": [None, None],
        None: [None, None],
    }
    assert_evaluates_to(spark, date_parts_expr, cases)
    assert_evaluates_to(spark, date_parts_expr, {date(1999, 3, 31): [1999, 3]}, "date")


def test_checked_sum_raises_only_if_total_overflows(spark):
    assert evaluate(spark, checked_sum("cell"), [2**62, 2**62, -1], "bigint") == [
        2**63 - 1
    ]
    assert evaluate(spark, checked_sum("cell"), [None], "bigint") == [None]
    with pytest.raises(
        PySparkException, match=f"total {2**63} needs more than 64 bits"
    ):
        evaluate(spark, checked_sum("cell"), [2**62, 2**62], "bigint")


def test_clean_title_truncates_at_nbsp_without_trimming(spark):
    cases = {f"Up{NBSP}": "Up", f"A{NBSP}B": "A", f"Up {NBSP}": "Up ", NBSP: ""}
    cases.update({"": None, None: None})
    assert_evaluates_to(spark, clean_title("cell"), cases)


def test_normalize_title_preserves_accents_and_punctuation(spark):
    cases = {f" RÊVE {NBSP} No.1{NBSP}": "rêve no.1", "A\tB": "a\tb"}
    assert_evaluates_to(spark, normalize_title("cell"), cases)


def test_split_list_preserves_every_token(spark):
    assert_evaluates_to(
        spark, split_list("cell"), {"a||b| a|": ["a", "", "b", " a", ""], "": None}
    )
    assert_evaluates_to(spark, split_list("cell", "."), {"a.b": ["a", "b"]})


def test_literals_are_escaped_and_round_trip_through_sql(spark):
    values = [
        "it's",
        "back\\slash",
        "${spark.app.name}",
        "",
        "Ciné",
        -(2**63),
        0.1,
        float("inf"),
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_json_length_requires_valid_array(spark, either_mode):
    valid = {
        "[]": 0,
        " [ {}, {} ]\n": 2,
        '[1, null, "x", [2, 3], {}]': 5,
        '[{"a": 1, "a": 2}]': 1,
    }
    not_arrays = [
        None,
        "",
        "null",
        "7",
        '"[1]"',
        '{"status": "missing"}',
        "__import__('os')",
    ]
    malformed = ["[{bad", '[{"a": 1}', "[{},]", "[NaN]", "[{'a': 1}]", '["a\nb"]']
    trailing_data = ["[] x", "[{}]]", "[{}]}", "[{}][{}]", "[{}], [{}]"]
    invalid = dict.fromkeys(
        not_arrays + malformed + trailing_data + JSON_INJECTION_CASES
    )
    assert_evaluates_to(spark, json_length("cell"), {**valid, **invalid})


def test_lead_genders_are_extracted_by_position(spark, either_mode):
    first, second = (
        known_code_at(json_genders("cell"), position) for position in (0, 1)
    )
    cases = {
        '[{"gender": 2}, {"gender": 1}]': [2, 1],
        '[{"gender": 1}]': [1, None],
        "[]": [None, None],
        '[{"gender": 2}, {"gender": 1}, {"gen': [None, None],
        '[{"gender": 2}, {"gender": 1}, {"gender": "x"}]': [2, 1],
    }
    unknown = ["{}", "null", "7", "[1]", '{"Gender": 1}', '{"of": {"gender": 1}}']
    unknown.append(json.dumps('{"gender": 1}'))
    for code in ("0", "null", '"2"', "1.5", "true", "[1]", 2**40):
        unknown.append(f'{{"gender": {code}}}')
    cases.update(
        {f'[{lead}, {{"gender": 2}}, {{"gender": 1}}]': [None, 2] for lead in unknown}
    )
    assert_evaluates_to(spark, f"array({first}, {second})", cases)


def test_company_names_are_decoded_and_joined(spark):
    cases = {
        "[]": "",
        r'[{"name": "A\/S"}, {"name": "Ciné \"X\""}, {"name": "A/S"}]': 'A/S|Ciné "X"|A/S',
        '[{"name": ""}, {"id": 1}, {"name": null}, 7, {"name": "B"}]': "|B",
        '{"name": "A"}': None,
    }
    assert_evaluates_to(spark, join_list(json_names("cell")), cases)


@batch_settings
@given(st.lists(_RECORDS | _SCALARS, min_size=2, max_size=4))
def test_malformed_json_handling_matches_strict_parser(spark, elements):
    valid_json = json.dumps(elements)
    truncated = [valid_json[:end] for end in range(len(valid_json) + 1)]
    mutations = truncated + [
        valid_json[:i] + valid_json[i + 1 :] for i in range(len(valid_json))
    ]
    for fragment in ("]", "]]", "}]", ",", ",[]", '"', ',"x":1', " x"):
        mutations += [
            valid_json[:i] + fragment + valid_json[i:]
            for i in range(len(valid_json) + 1)
        ]

    def parse_genders(text):
        try:
            parsed = json.loads(text)
        except ValueError:
            return None
        codes = (
            item.get("gender") if isinstance(item, dict) else None for item in parsed
        )
        return [code if type(code) is int else None for code in codes]

    assert_evaluates_to(
        spark, json_genders("cell"), {text: parse_genders(text) for text in mutations}
    )


def test_revenue_bands_are_open_ended(spark):
    cases = {
        -(2**63): 1,
        0: 1,
        280_999_999: 1,
        281_000_000: 2,
        1_880_999_999: 9,
        None: None,
    }
    cases.update({1_881_000_000: 10, 2_800_000_000: 10, 2**63 - 1: 10})
    assert_evaluates_to(spark, labels.revenue_band("cell"), cases, "bigint")
    assert_evaluates_to(
        spark, labels.revenue_band("cell", 0, 50, 3), {49: 1, 50: 2, 900: 3}, "bigint"
    )


def test_profit_is_exact_or_raises_on_overflow(spark):
    cases = {7: 2, 5 - 2**63: -(2**63), 2**63 - 1: 2**63 - 6, None: None}
    assert_evaluates_to(spark, labels.profit("cell", "5L"), cases, "bigint")
    with pytest.raises(
        PySparkException, match=f"profit {-(2**63) - 1} needs more than 64 bits"
    ):
        evaluate(spark, labels.profit("cell", "5L"), [4 - 2**63], "bigint")


def test_grade_thresholds_are_inclusive_lower_bounds(spark):
    cases = {
        103_862_963: "A",
        103_862_962: "B",
        321_508: "C",
        -98_008: "D",
        -98_009: "E",
    }
    assert_evaluates_to(spark, labels.grade_by_limits("cell"), cases, "bigint")


@pytest.mark.parametrize(
    ("rule", "grades"),
    [
        (labels.even_grade_ranks, "AAAAABBBBBCCCCCDDDDEEEE"),
        (labels.even_grade_ranks, "ABC"),
        (labels.gapped_grade_ranks, "AAAAEBBBBECCCCEDDDDEEEE"),
        (labels.gapped_grade_ranks, "AEBEC"),
        (labels.gapped_grade_ranks, "EEE"),
    ],
)
def test_grade_rules(spark, rule, grades):
    grade_expr = labels.grade_by_rank("cell", rule(len(grades)))
    assert "".join(evaluate(spark, grade_expr, range(len(grades)), "bigint")) == grades
