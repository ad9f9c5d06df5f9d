"""Temporal views of change data: SCD Type 2 history, daily net changes and as-of joins."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, expr, lit, struct, when

from changeflow.functions.clock import utc_day
from changeflow.functions.json_values import integer_at, string_at, parse_json_objects
from changeflow.operators.mirror import changes_to_row_states
from changeflow.plans.frames import latest_per_key, union_all
from changeflow.plans.ordered import (
    lead_value,
    last_non_null_before,
    with_window_measures,
    sum_before,
)
from changeflow.sources.catalog import is_table
from changeflow.sources.change_records import ROW_KEY
from changeflow.storage.workspace import Workspace

_MIN_SEQ = -(2**63)


@dataclass(frozen=True)
class ForeignKey:
    """An integer ``field`` in the ``child`` table's row images that references a ``parent`` row id."""

    child: str
    field: str
    parent: str


def build_scd2_history(changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: every row version with its validity range in log positions."""
    events = changes_to_row_states(changes).selectExpr(
        *ROW_KEY,
        "last_seq AS from_seq",
        "(last_seq, is_tombstone) AS event",
        "int(NOT is_tombstone) AS is_version",
        "row_image",
    )
    with_bounds = with_window_measures(
        events,
        ROW_KEY,
        ["from_seq"],
        drop_copies=True,
        next_event=lead_value("event"),
        n_earlier=sum_before("is_version"),
    )
    return with_bounds.filter("is_version = 1").selectExpr(
        *ROW_KEY,
        "from_seq",
        "next_event.last_seq AS to_seq",
        "n_earlier + 1 AS version_no",
        "next_event.is_tombstone IS TRUE AS ended_by_delete",
        "row_image",
    )


def get_affected_versions(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Union ``incoming`` upserts and tombstones with the ``stored`` versions whose end may change.

    Stored versions are flagged ``is_stored`` and take precedence over incoming duplicates.
    """
    combined = union_all([stored.withColumn("is_stored", lit(True)), incoming])
    return latest_per_key(combined, [*keys, "seq"], ["is_stored"])


def update_version_bounds(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Close each affected version at the start of the next; return only new or changed versions."""
    with_start = versions.selectExpr("*", "(seq, valid_from) AS _start")
    return (
        with_window_measures(with_start, keys, ["seq"], _end=lead_value("_start"))
        .filter("is_stored IS NULL OR NOT to_seq <=> _end.seq")
        .withColumns({"to_seq": col("_end.seq"), "valid_to": col("_end.valid_from")})
        .drop("is_stored", "_start", "_end")
    )


def compute_net_changes(changes: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Collapse the creates, updates and deletes of each group into one ``net_op``.

    The result has the first change's before image and the last change's after image. Rows created
    and then deleted within a group are omitted.
    """
    writes = changes.filter("action <> 'other'")
    boundary_states = writes.groupBy(*group_keys).agg(
        expr("min_by((action <> 'create' AS existed, before_image), seq) AS opening"),
        expr("max_by((action <> 'delete' AS remains, after_image), seq) AS closing"),
        expr("max(seq) AS last_seq"),
    )
    # Duplicates only affect the count, so compute it separately to deduplicate without shuffling images.
    counts = writes.groupBy(*group_keys).agg(count_distinct("seq").alias("n_changes"))
    return (
        boundary_states.filter("opening.existed OR closing.remains")
        .join(counts, list(group_keys))
        .selectExpr(
            *group_keys,
            "if(opening.existed, if(closing.remains, 'u', 'd'), 'c') AS net_op",
            "n_changes",
            "last_seq",
            "if(opening.existed, opening.before_image, NULL) AS before_image",
            "if(closing.remains, closing.after_image, NULL) AS after_image",
        )
    )


def compute_daily_net_changes(changes: DataFrame) -> DataFrame:
    """Return one net change per row and ``load_day``, the UTC day on which the changes were read."""
    return compute_net_changes(
        changes.withColumn("load_day", utc_day("read_at")), ["load_day", *ROW_KEY]
    )


def enrich_as_of(
    snapshot: DataFrame,
    changes: DataFrame,
    foreign_key: ForeignKey,
    parent_fields: Sequence[str],
    workspace: Workspace,
) -> DataFrame:
    """Enrich each child table change with its ``parent`` row as of the same log position.

    ``parent`` is a struct of the version's ``seq`` and its string ``parent_fields``; it is null if
    the row was unknown or deleted. The snapshot applies to all positions before a row's first change.
    Child changes and parent versions are unioned and ordered per parent key to avoid join fan-out.
    """
    image = expr("if(action = 'delete', before_image, after_image)")
    children = parse_json_objects(
        changes.filter(is_table(foreign_key.child)), _image=image
    ).select(
        "seq",
        "row_id",
        integer_at("_image", f"$.{foreign_key.field}").alias(foreign_key.field),
    )
    fields = [string_at("_image", f"$.{name}").alias(name) for name in parent_fields]
    parent = when(col("action") != "delete", struct("seq", *fields)).alias("parent")
    parent_versions = [
        parse_json_objects(
            df.filter(is_table(foreign_key.parent)), _image="after_image"
        ).select(
            position.alias("seq"),
            col("row_id").alias(foreign_key.field),
            struct(parent).alias("_version"),
        )
        for df, position in ((snapshot, lit(_MIN_SEQ)), (changes, col("seq")))
    ]
    combined = workspace.save(union_all([children, *parent_versions]).distinct())
    matched = with_window_measures(
        combined, [foreign_key.field], ["seq"], _as_of=last_non_null_before("_version")
    )
    return matched.filter("row_id IS NOT NULL").select(
        "seq", "row_id", foreign_key.field, "_as_of.parent"
    )
