"""Filter changes by database and table name patterns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat_ws, explode, when

from changeflow.sources.catalog import TABLE_KEY


@dataclass(frozen=True)
class Subscription:
    """Database and table filters, as case-sensitive regexes that must match the full name.

    ``tables`` are matched against ``db.table``. If empty, all tables in the databases are included.
    """

    databases: Sequence[str]
    tables: Sequence[str] = ()

    def matches(self) -> Column:
        matches_database = _matches_any(col("db_name"), self.databases)
        if not self.tables:
            return matches_database
        return matches_database & matches_table(self.tables)


def matches_table(patterns: Sequence[str]) -> Column:
    """Build a predicate that is true if ``db.table`` fully matches any of the regexes."""
    return _matches_any(concat_ws(".", *TABLE_KEY), patterns)


def _matches_any(name: Column, patterns: Sequence[str]) -> Column:
    alternatives = "|".join(f"(?:{pattern})" for pattern in patterns)
    return name.rlike(rf"\A(?:{alternatives})\z")


def filter_captured_tables(
    changes: DataFrame, databases: Sequence[str], tables: Sequence[str] = ()
) -> DataFrame:
    """Filter changes or catalog rows to the matching databases and tables."""
    return changes.filter(Subscription(databases, tables).matches())


def fan_out_to_subscriptions(
    changes: DataFrame, subscriptions: Mapping[str, Subscription]
) -> DataFrame:
    """Return one row per change and matching ``subscription``, using a single scan."""
    matched_names = [
        when(subscription.matches(), name)
        for name, subscription in subscriptions.items()
    ]
    return changes.withColumn("subscription", explode(array(*matched_names))).filter(
        "subscription IS NOT NULL"
    )
