"""Encode numeric and categorical columns as feature vectors."""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import astuple, dataclass, replace
from functools import partial, reduce
from itertools import accumulate

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession

from reelgrade.functions.literals import literal
from reelgrade.operators.concurrency import run_concurrently
from reelgrade.operators.rows import create_local_dataframe
from reelgrade.operators.scaling import fit_spreads, indicator_quartiles, scale_column
from reelgrade.operators.vocabulary import VOCABULARY_SCHEMA, Categorical, Vocabulary

DataFrameTransform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class FeatureSet:
    """A model's input columns. No other column is ever used as a feature."""

    numeric: tuple[str, ...]
    categorical: tuple[Categorical, ...]

    @property
    def columns(self) -> tuple[str, ...]:
        """All column names, in feature vector order."""
        return (*self.numeric, *(source.column for source in self.categorical))


def multi_hot_encode(matches_col: str, n_slots: int, on_value: str = "1") -> str:
    """Build a SQL array with ``on_value`` in slots matched by ``Vocabulary.look_up``, else 0."""
    zeros = f"array_repeat(0 * {on_value}, int(%s) - size(filled))"
    return f"""aggregate(
        {matches_col}.slot,
        array_repeat({on_value}, 0),
        (filled, slot) -> concat(filled, {zeros % "slot"}, array({on_value})),
        filled -> concat(filled, {zeros % n_slots}))"""


@dataclass(frozen=True)
class Encoder:
    """Fitted feature encoder: numeric columns divided by their spreads, then one slot per category.

    If ``normalized``, each vector is then divided by its L1 norm. Categories not seen during
    fitting are ignored.
    """

    spreads: Mapping[str, int]
    vocabularies: Sequence[Vocabulary]
    normalized: bool

    @classmethod
    def fit(cls, df: DataFrame, features: FeatureSet) -> "Encoder":
        """Fit spreads and vocabularies for scaled, normalized vectors. Takes several scans."""
        fit_jobs = [
            partial(fit_spreads, df, features.numeric),
            *_vocabulary_fits(df, features),
        ]
        spreads, *vocabularies = run_concurrently(df.sparkSession, fit_jobs)
        return cls(spreads, vocabularies, normalized=True)

    @classmethod
    def fit_unscaled(cls, df: DataFrame, features: FeatureSet) -> "Encoder":
        """Fit only the vocabularies, for vectors without scaling or normalization."""
        vocabularies = run_concurrently(df.sparkSession, _vocabulary_fits(df, features))
        return cls(dict.fromkeys(features.numeric, 1), vocabularies, normalized=False)

    @property
    def columns(self) -> tuple[str, ...]:
        """The input columns, in feature vector order."""
        return (
            *self.spreads,
            *(vocabulary.source.column for vocabulary in self.vocabularies),
        )

    @property
    def n_slots(self) -> int:
        """The feature vector size."""
        return len(self.spreads) + sum(
            vocabulary.n_slots for vocabulary in self.vocabularies
        )

    def without_implied_slots(self) -> "Encoder":
        """Drop the last category of each single-valued column, as the others imply it."""
        vocabularies = [
            v if v.source.separator else v.without_last() for v in self.vocabularies
        ]
        return replace(self, vocabularies=vocabularies)

    def with_scaled_indicators(self, n_rows: int) -> "Encoder":
        """Also scale indicators by their interquartile range over the ``n_rows`` training rows.

        An indicator's IQR is 1 or 0, so this removes categories present in less than 25% or more
        than 75% of the rows and leaves the rest unchanged.
        """
        nonzero_iqr = " < ".join(indicator_quartiles("n_rows", n_rows))
        return replace(
            self, vocabularies=[v.where(nonzero_iqr) for v in self.vocabularies]
        )

    def slots(self, spark: SparkSession) -> DataFrame:
        """Return ``slot``, ``feature``, ``source_column`` and, for categories, ``n_rows``."""
        numeric_df = create_local_dataframe(
            spark,
            [(slot, column, column, None) for slot, column in enumerate(self.spreads)],
            "slot int, feature string, source_column string, n_rows bigint",
        )
        categorical_dfs = (
            vocabulary.table.selectExpr(
                f"int(slot + {offset})",
                f"{_feature_prefix(vocabulary)} || category",
                literal(vocabulary.source.column),
                "n_rows",
            )
            for vocabulary, offset in self._first_slots()
        )
        return reduce(DataFrame.union, categorical_dfs, numeric_df)

    def source_column(self, slot: int) -> str:
        """Return the input column that a slot is derived from."""
        for vocabulary, offset in reversed(self._first_slots()):
            if slot >= offset:
                return vocabulary.source.column
        return list(self.spreads)[slot]

    def arrays(
        self,
        df: DataFrame,
        keep: Sequence[str],
        rearrange: DataFrameTransform | None = None,
    ) -> DataFrame:
        """Return the ``keep`` columns and ``features`` as a dense array.

        ``rearrange`` can repartition the rows after the category lookup, while they are narrow.
        """
        matched_df = rearrange(self._matched(df)) if rearrange else self._matched(df)
        numeric_sql = ", ".join(f"{expr} / _norm" for expr in self._numbers())
        blocks = (
            multi_hot_encode(_matches(v), v.n_slots, "1D / _norm")
            for v in self.vocabularies
        )
        features_expr = f"concat({', '.join([f'array({numeric_sql})', *blocks])})"
        return matched_df.selectExpr(*keep, f"{features_expr} AS features")

    def vectors(
        self,
        df: DataFrame,
        keep: Sequence[str],
        rearrange: DataFrameTransform | None = None,
    ) -> DataFrame:
        """Return the ``keep`` columns and ``features`` as a Spark ML vector."""
        arrays_df = self.arrays(df, keep, rearrange)
        return arrays_df.withColumn("features", array_to_vector("features"))

    def entries(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the ``keep`` columns, ``slot``, ``feature`` and ``value`` per nonzero entry.

        The cost per row does not grow with the vector size.
        """
        numeric_sql = ", ".join(
            f"struct({slot} AS slot, '{column}' AS feature, {expr} / _norm AS value)"
            for slot, (column, expr) in enumerate(zip(self.spreads, self._numbers()))
        )
        blocks = (f"""transform({_matches(vocabulary)}, match -> struct(
                int(match.slot + {offset}) AS slot,
                {_feature_prefix(vocabulary)} || match.category AS feature,
                1D / _norm AS value))""" for vocabulary, offset in self._first_slots())
        entries_expr = (
            f"inline(concat({', '.join([f'array({numeric_sql})', *blocks])}))"
        )
        return self._matched(df).selectExpr(*keep, entries_expr).where("value != 0")

    def plain_arrays(self, df: DataFrame) -> DataFrame:
        """Return unnormalized ``features`` arrays for use with ``variant``."""
        return replace(self, normalized=False).arrays(df, keep=[])

    def variant(self, column: str, value: int) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that encodes rows with a numeric column fixed at ``value``.

        It takes a matrix with one ``plain_arrays`` row per column. The norm is summed in the same
        order as in ``arrays``, so the floating-point results match exactly.
        """
        slot = list(self.spreads).index(column)
        spread = self.spreads[column]
        scaled_value = float(value) / float(spread) if spread else 0.0
        n_numeric = len(self.spreads)
        normalized = self.normalized
        blocks = [
            slice(offset, offset + v.n_slots) for v, offset in self._first_slots()
        ]

        def encode(unnormalized: np.ndarray) -> np.ndarray:
            vectors = unnormalized.copy()
            vectors[slot] = scaled_value
            if normalized:
                norm = sum(
                    [
                        *abs(vectors[:n_numeric]),
                        *(vectors[b].sum(axis=0) for b in blocks),
                    ]
                )
                vectors /= np.where(norm == 0, 1, norm)
            return vectors

        return encode

    def _numbers(self) -> list[str]:
        return [scale_column(column, spread) for column, spread in self.spreads.items()]

    def _first_slots(self) -> list[tuple[Vocabulary, int]]:
        offsets = accumulate(
            (v.n_slots for v in self.vocabularies), initial=len(self.spreads)
        )
        return list(zip(self.vocabularies, offsets))

    def _matched(self, df: DataFrame) -> DataFrame:
        """Add a matches column per vocabulary and the row's normalization divisor, ``_norm``."""
        for vocabulary in self.vocabularies:
            df = vocabulary.look_up(df, _matches(vocabulary))
        l1_expr = " + ".join(
            [f"abs({expr})" for expr in self._numbers()]
            + [f"size({_matches(vocabulary)})" for vocabulary in self.vocabularies]
        )
        norm_expr = f"coalesce(nullif({l1_expr}, 0), 1D)" if self.normalized else "1D"
        return df.selectExpr("*", f"{norm_expr} AS _norm")

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the spreads and vocabularies to a new directory."""
        settings = {
            "spreads": dict(self.spreads),
            "vocabularies": [(astuple(v.source), v.n_slots) for v in self.vocabularies],
            "normalized": self.normalized,
        }
        tables = {
            "settings": create_local_dataframe(
                spark, [(json.dumps(settings),)], "settings string"
            )
        }
        tables.update(
            {f"categories-{v.source.column}": v.table for v in self.vocabularies}
        )
        run_concurrently(
            spark,
            (
                partial(table.write.parquet, f"{path}/{name}")
                for name, table in tables.items()
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Encoder":
        """Load an encoder written by ``save``."""

        def read_table(name: str, schema: str) -> DataFrame:
            return spark.read.schema(schema).parquet(f"{path}/{name}")

        settings = json.loads(
            read_table("settings", "settings string").first().settings
        )
        vocabularies = []
        for source_fields, n_slots in settings["vocabularies"]:
            source = Categorical(*source_fields)
            table = read_table(f"categories-{source.column}", VOCABULARY_SCHEMA)
            vocabularies.append(Vocabulary(source, table, n_slots))
        return cls(settings["spreads"], vocabularies, settings["normalized"])


def _vocabulary_fits(df: DataFrame, features: FeatureSet) -> list[partial]:
    return [partial(Vocabulary.fit, df, source) for source in features.categorical]


def _matches(vocabulary: Vocabulary) -> str:
    return f"_{vocabulary.source.column}_matches"


def _feature_prefix(vocabulary: Vocabulary) -> str:
    return literal(f"{vocabulary.source.column}=")
