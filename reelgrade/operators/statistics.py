"""Descriptive statistics over many columns at once."""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgrade.functions.literals import literal
from reelgrade.operators.ordering import running_totals
from reelgrade.operators.rows import create_local_dataframe

# HyperLogLog sketches of 2^14 registers have a standard error of 0.8%.
_SKETCH_BITS = 14
_SKETCH_MERGE_GROUPS = 64


def estimate_distinct(df: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Return ``field``, ``n_values`` and ``approx_distinct`` for each string array expression.

    Null and empty values are ignored. One scan builds a sketch per field and partition; the
    sketches are merged in two stages, so that no task receives all of them.
    """
    field_structs = ", ".join(
        f"struct('{name}', {expr} AS items)" for name, expr in fields.items()
    )
    values = (
        df.selectExpr(f"inline(array({field_structs})) AS (field, items)")
        .selectExpr("field", "explode(items) AS value")
        .where("value != ''")
    )
    field_placeholders = create_local_dataframe(
        df.sparkSession, [(name, None) for name in fields], "field string, value string"
    )
    return (
        values.union(field_placeholders)
        .selectExpr("*", f"spark_partition_id() % {_SKETCH_MERGE_GROUPS} AS merger")
        .groupBy("field", "merger")
        .agg(
            F.expr("count(value) AS n"),
            F.expr(f"hll_sketch_agg(value, {_SKETCH_BITS}) AS sketch"),
        )
        .groupBy("field")
        .agg(
            F.expr("sum(n) AS n_values"),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS approx_distinct"),
        )
    )


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``feature_a``, ``feature_b`` and the Pearson ``correlation`` for each column pair.

    The columns must not contain nulls. The correlation is null if either is constant. One aggregate
    tracks the running moments of every column and pair, so each task shuffles a single row.
    """
    pairs = list(combinations(sorted(columns), 2))
    stddevs = (
        f"if(min({c}) < max({c}), stddev_pop({c}), NULL) AS {c}" for c in columns
    )
    covariances = ", ".join(f"covar_pop({a}, {b})" for a, b in pairs)
    numeric_df = df.selectExpr(*(f"double({name}) AS {name}" for name in columns))
    moments = numeric_df.selectExpr(*stddevs, f"array({covariances}) AS _covariances")
    pair_exprs = ", ".join(
        f"'{a}', '{b}', try_divide(_covariances[{index}], {a} * {b})"
        for index, (a, b) in enumerate(pairs)
    )
    unpivoted = moments.selectExpr(
        f"stack({len(pairs)}, {pair_exprs}) AS (feature_a, feature_b, r)"
    )
    return unpivoted.selectExpr(
        "feature_a", "feature_b", "if(abs(r) > 1, sign(r), r) AS correlation"
    )


def distribution_distances(
    old_df: DataFrame, new_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compare the distributions of non-null integer columns in two DataFrames.

    Returns, per ``feature``: ``n_old``, ``n_new``, the Kolmogorov-Smirnov ``distance``, and
    ``n_outside``, the number of new values outside the old range. The last two are null if either
    input is empty. Only counts per distinct value are shuffled.
    """
    values = f"posexplode(array({', '.join(f'bigint({c})' for c in columns)})) AS (place, value)"
    combined = old_df.selectExpr(values, "1 AS old", "0 AS new").union(
        new_df.selectExpr(values, "0", "1")
    )
    counts = combined.groupBy("place", "value").agg(
        F.expr("sum(old) old"), F.expr("sum(new) new")
    )
    cdf_exprs = [
        f"try_divide({side}_before + {side}, {side}_total)" for side in ("old", "new")
    ]
    is_out_of_range = "old_before + old = 0 OR old_before = old_total"
    metric_exprs = (
        "sum(old)",
        "sum(new)",
        f"max(abs({' - '.join(cdf_exprs)}))",
        f"sum(if({is_out_of_range}, new, 0)) FILTER (WHERE old_total > 0 AND new_total > 0)",
    )
    cumulative = running_totals(counts, "place", "value", ["old", "new"]).groupBy(
        "place"
    )
    results = {
        index: metrics
        for index, *metrics in cumulative.agg(*map(F.expr, metric_exprs)).collect()
    }
    return create_local_dataframe(
        old_df.sparkSession,
        [
            (name, *results.get(index, (0, 0, None, None)))
            for index, name in enumerate(columns)
        ],
        "feature string, n_old bigint, n_new bigint, distance double, n_outside bigint",
    )


def chi_squares(contingency_df: DataFrame, n_rows: int, n_positive: int) -> DataFrame:
    """Compute Pearson's ``chi_square`` and ``cramers_v`` for each factor against a binary outcome.

    ``contingency_df`` has ``factor``, ``n_rows`` and ``n_positive`` for each observed factor level;
    each factor's counts must sum to the given totals. Both statistics are null if only one level or
    one outcome occurs.
    """
    # The BD suffix marks a decimal literal, so the products neither overflow nor lose precision.
    scaled_residual = f"n_positive * {n_rows}BD - n_rows * {n_positive}BD"
    outcome_pairs = float(n_positive * (n_rows - n_positive))
    statistic = (
        f"try_divide(sum(pow({scaled_residual}, 2) / n_rows), {literal(outcome_pairs)})"
    )
    return (
        contingency_df.groupBy("factor")
        .agg(
            F.expr("count(*) AS n_values"),
            F.expr(f"if(count(*) > 1, {statistic}, NULL) AS chi_square"),
        )
        .selectExpr(
            "*",
            f"if(chi_square > {n_rows}, 1, sqrt(chi_square / {n_rows})) AS cramers_v",
        )
    )
