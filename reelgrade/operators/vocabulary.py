"""Frequency-ordered indexing and lookup of categorical values."""

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from reelgrade.functions.literals import literal_list
from reelgrade.functions.text import split_list
from reelgrade.operators.ordering import number_rows
from reelgrade.operators.rows import create_local_dataframe
from reelgrade.sources.storage import materialize

# Up to this many of the most frequent categories are inlined in the query plan as literals. The
# rest are joined. Each of those is rarer than one token in HEAD_SIZE, so none is a hot key.
HEAD_SIZE = 256
VOCABULARY_SCHEMA = "slot bigint, category string, occurrences bigint, n_rows bigint"
_MATCHES_TYPE = "array<struct<slot:bigint,category:string>>"


@dataclass(frozen=True)
class Categorical:
    """A string column holding one category, or a delimited list if ``separator`` is set."""

    column: str
    separator: str | None = None
    keep_empty: bool = True

    @property
    def tokens(self) -> str:
        """A SQL array of the row's categories, not normalized; empty for null or empty input."""
        if self.separator is None:
            return f"if({self.column} != '', array({self.column}), array())"
        tokens = f"coalesce({split_list(self.column, self.separator)}, array())"
        return tokens if self.keep_empty else f"array_remove({tokens}, '')"


def materialize_with_row_ids(rows: DataFrame) -> DataFrame:
    """Materialize rows with a unique ``_row`` ID, so a later ``look_up`` can skip that step."""
    return materialize(rows.selectExpr("*", "monotonically_increasing_id() AS _row"))


def count_categories(rows: DataFrame, source: Categorical) -> DataFrame:
    """Count each category's total ``occurrences`` and the rows that contain it (``n_rows``)."""
    tokens_df = rows.selectExpr(f"{source.tokens} AS tokens").selectExpr(
        "size(tokens) AS n_tokens", "concat(tokens, array_distinct(tokens)) AS tokens"
    )
    return (
        tokens_df.selectExpr("n_tokens", "posexplode(tokens) AS (place, category)")
        .groupBy("category")
        .agg(
            F.expr("count_if(place < n_tokens) AS occurrences"),
            F.expr("count_if(place >= n_tokens) AS n_rows"),
        )
    )


@dataclass(frozen=True)
class Vocabulary:
    """A mapping of categories to zero-based slots, by descending frequency and then code point.

    There is no limit on its size. ``table`` follows ``VOCABULARY_SCHEMA``.
    """

    source: Categorical
    table: DataFrame
    n_slots: int

    @classmethod
    def fit(cls, rows: DataFrame, source: Categorical) -> "Vocabulary":
        """Learn the vocabulary of a column, in one scan of ``rows``."""
        counts = materialize(count_categories(rows, source))
        order_by = [F.desc("occurrences"), "category"]
        head = counts.orderBy(*order_by).take(HEAD_SIZE + 1)
        if len(head) > HEAD_SIZE:
            return cls(source, *number_rows(counts, order_by, "slot"))
        entries = [(slot, *entry) for slot, entry in enumerate(head)]
        return cls(
            source,
            create_local_dataframe(rows.sparkSession, entries, VOCABULARY_SCHEMA),
            len(head),
        )

    def where(self, condition: str) -> "Vocabulary":
        """Filter categories by a condition on ``table``. Dropped categories' slots stay reserved."""
        return replace(self, table=self.table.where(condition))

    def without_last(self) -> "Vocabulary":
        """Drop the least frequent category's slot; one-hot encoding represents it as all zeros."""
        n_slots = max(self.n_slots - 1, 0)
        return replace(self.where(f"slot < {n_slots}"), n_slots=n_slots)

    def look_up(self, rows: DataFrame, name: str) -> DataFrame:
        """Add column ``name`` with each row's distinct (slot, category) matches, sorted by slot."""
        if self.n_slots > HEAD_SIZE:
            return self._look_up_by_join(rows, name)
        return rows.selectExpr("*", f"sort_array({self._head_matches()}) AS {name}")

    def unknown(self, rows: DataFrame) -> DataFrame:
        """Return rows with an out-of-vocabulary ``category``. Supports streaming DataFrames."""
        rows = self._without_head(rows)
        if self.n_slots > HEAD_SIZE:
            rows = rows.join(self._tail, "category", "left_anti").select(*rows.columns)
        return rows

    @cached_property
    def _head(self) -> list[Row]:
        return sorted(
            self.table.where(f"slot < {HEAD_SIZE}").select("slot", "category").collect()
        )

    @property
    def _tail(self) -> DataFrame:
        return self.table.where(f"slot >= {HEAD_SIZE}").select("slot", "category")

    def _look_up_by_join(self, rows: DataFrame, name: str) -> DataFrame:
        """Join rare tokens to their slots, then group the matches by materialized row ID."""
        rows_with_ids = (
            rows if "_row" in rows.columns else materialize_with_row_ids(rows)
        )
        rare_matches = (
            rows_with_ids.selectExpr(
                "_row", f"explode(array_distinct({self.source.tokens})) AS category"
            )
            .transform(self._without_head)
            .join(self._tail, "category")
            .groupBy("_row")
            .agg(F.expr("collect_list(struct(slot, category)) AS _rare"))
        )
        matches = f"concat({self._head_matches()}, coalesce(_rare, array()))"
        return rows_with_ids.join(rare_matches, "_row", "left").selectExpr(
            *rows.columns, f"sort_array({matches}) AS {name}"
        )

    def _without_head(self, rows: DataFrame) -> DataFrame:
        head_categories = literal_list(entry.category for entry in self._head)
        return (
            rows.where(f"category NOT IN ({head_categories})")
            if head_categories
            else rows
        )

    def _head_matches(self) -> str:
        if not self._head:
            return f"CAST(array() AS {_MATCHES_TYPE})"
        slots, categories = (
            f"array({literal_list(column)})" for column in zip(*self._head)
        )
        slot = f"{slots}[int(array_position({categories}, token)) - 1]"
        known_tokens = f"array_intersect({categories}, {self.source.tokens})"
        return f"transform({known_tokens}, token -> struct({slot} AS slot, token AS category))"
