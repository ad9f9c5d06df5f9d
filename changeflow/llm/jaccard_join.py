"""An exact self-join of documents by the Jaccard similarity of their word shingles.

Text is split on ASCII whitespace, with A-Z lower-cased. A text shorter than a shingle yields one
shingle; a null or blank text yields none and matches nothing. Shingles are compared by 64-bit hash.

1. Deduplicate identical sets, and prune sets with too many unique shingles to reach the threshold.
2. Sort each set's shingles by ascending frequency. Two similar sets must then share a shingle in
   their *prefixes* (prefix filtering).
3. Cluster sets by *leader*: the set with the lowest fraction of unique shingles among those sharing
   a prefix shingle. Split clusters into bounded-size shards, and replicate the leader to each.
4. Index each shard and query it with its own sets using DivideSkip. Then route sets as queries to
   the other shards that contain one of their prefix shingles, so that no pair is missed. A shard
   with many incoming queries is replicated, and each replica receives a bounded share of them.

When only connected components are needed, both searches skip sets already connected to the query.
A million near-duplicates then need a million local queries and no cross-shard queries, instead of
an all-pairs comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    expr,
    first,
    monotonically_increasing_id,
    size,
)

from changeflow.llm.arrays import lengths_to_offsets
from changeflow.llm.corpus import (
    ROW_KEY,
    unpack_extra_columns,
    row_key,
    pack_extra_columns,
)
from changeflow.llm.divide_skip import InvertedIndex
from changeflow.llm.scratch import ScratchWorkspace, persist_result
from changeflow.llm.shingle_sets import build_shingle_sets
from changeflow.llm.tasks import Columns, flatten_values, map_groups
from changeflow.plans.frames import union_all
from changeflow.plans.graphs import find_connected_components

# Fixed per-set overhead added to the shingle count; this also bounds the number of sets per shard.
_SET_WEIGHT = 64
_MIN_ROW_SQL = "min(struct(doc_id IS NULL AS unnamed, doc_id, row_hash)) AS least"


@dataclass(frozen=True)
class JaccardJoin:
    """A similarity self-join that matches documents if ``100 * intersection >= percent * union``.

    ``shard_shingles`` sizes the inverted indexes and does not affect results. Ids may be null or
    duplicated: every row is a document, and a repeated row is an exact duplicate. Empty input
    produces empty output.
    """

    shingle_words: int = 5
    percent: int = 80
    shard_shingles: int = 200_000

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingle_words must be positive, and percent from 1 to 100"
            )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``group_size`` for each row.

        A group is a connected component of the similarity graph. Its id is its minimum ``doc_id``,
        or null if all of its ids are null.
        """
        return self._grouped(docs).selectExpr(
            "doc_id", "size AS n_shingles", "least.doc_id AS component_id", "group_size"
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the minimum id (nulls last) in each group, with all its columns."""
        canonical = self._grouped(docs).filter(
            "doc_id <=> least.doc_id AND row_hash = least.row_hash"
        )
        rows = pack_extra_columns(docs).select("*", *row_key("doc_id", "text"))
        retained = rows.join(canonical.hint("shuffle_hash"), ROW_KEY, "left_semi")
        return unpack_extra_columns(retained.dropDuplicates(ROW_KEY), docs)

    def links(self, docs: DataFrame) -> DataFrame:
        """Return similar pairs as ``doc_id``, ``other_id`` and ``similarity``.

        Exact duplicates are not expanded: documents with identical sets are represented by their
        minimum id, and each of the others is paired only with that id, with similarity 1. The
        output is quadratic in the size of a near-duplicate group.
        """
        with ScratchWorkspace(docs.sparkSession, "jaccard-join") as scratch:
            rows, sets = self._distinct_sets(docs, scratch)
            shards = _Shards.build(
                self._ranked(sets, scratch), self.shard_shingles, scratch
            )
            search = partial(_find_similar_pairs, self.percent)
            schema = "a BIGINT, b BIGINT, similarity DOUBLE"
            singleton_labels = shards.placed.selectExpr("set_id", "set_id AS label")
            set_pairs = union_all(
                map_groups(search_df, ["shard"], search, schema)
                for search_df in (
                    shards.home_searches(),
                    shards.visits(singleton_labels, scratch),
                )
            )
            canonical_ids = sets.select("set_id", "least.doc_id")
            near_pairs = (
                set_pairs.distinct()
                .join(canonical_ids.toDF("a", "first"), "a")
                .join(canonical_ids.toDF("b", "second"), "b")
                .selectExpr("array_sort(array(first, second)) AS ids", "similarity")
                .selectExpr("ids[0] AS doc_id", "ids[1] AS other_id", "similarity")
            )
            exact_pairs = (
                rows.join(sets.select("digest", "least"), "digest")
                .filter("NOT doc_id <=> least.doc_id")
                .selectExpr(
                    "least.doc_id AS doc_id", "doc_id AS other_id", "1D AS similarity"
                )
            )
            return persist_result(
                near_pairs.unionByName(exact_pairs.distinct()), "jaccard-links"
            )

    def _grouped(self, docs: DataFrame) -> DataFrame:
        """Return each row's id, row key and ``size``, with its group's ``least`` row and size."""
        with ScratchWorkspace(docs.sparkSession, "jaccard-join") as scratch:
            rows, sets = self._distinct_sets(docs, scratch)
            shards = _Shards.build(
                self._ranked(sets, scratch), self.shard_shingles, scratch
            )
            set_roots = sets.join(
                self._roots(shards, scratch), "set_id", "left"
            ).selectExpr("digest", "least", "copies", "coalesce(root, set_id) AS root")
            set_roots = scratch.save(set_roots)
            groups = set_roots.groupBy("root").agg(
                F.min("least").alias("least"), F.sum("copies").alias("group_size")
            )
            groups_by_digest = scratch.join_back(
                set_roots.select("digest", "root"), groups, "root"
            )
            candidates = rows.filter("is_candidate").join(groups_by_digest, "digest")
            singletons = rows.filter("NOT is_candidate").selectExpr(
                "*",
                "struct(doc_id IS NULL AS unnamed, doc_id, row_hash) AS least",
                "1L group_size",
            )
            columns = ["doc_id", *ROW_KEY, "size", "least", "group_size"]
            return persist_result(
                candidates.select(columns).union(singletons.select(columns)),
                "jaccard-groups",
            )

    def _distinct_sets(
        self, docs: DataFrame, scratch: ScratchWorkspace
    ) -> tuple[DataFrame, DataFrame]:
        shingled = build_shingle_sets(docs, self.shingle_words, self.percent)
        rows = scratch.save(shingled.withColumn("is_candidate", size("shingles") > 0))
        sets = (
            rows.filter("is_candidate")
            .groupBy("digest", "size")
            .agg(
                expr(_MIN_ROW_SQL),
                count("*").alias("copies"),
                first("shingles").alias("all"),
            )
        )
        return rows, scratch.save(
            sets.withColumn("set_id", monotonically_increasing_id())
        )

    def _ranked(self, sets: DataFrame, scratch: ScratchWorkspace) -> DataFrame:
        """Return the sets that can reach the threshold, with their shared shingles rarest first."""
        postings = sets.select("set_id", explode("all").alias("shingle"))
        frequencies = postings.groupBy("shingle").count().filter("count > 1")
        ranked = (
            scratch.join_back(postings, frequencies, "shingle")
            .repartition("set_id")
            .groupBy("set_id")
            .agg(
                expr(
                    "sort_array(collect_list(struct(count, shingle))).shingle AS shared"
                )
            )
            .join(sets.select("set_id", "size"), "set_id")
            .selectExpr(
                "*",
                f"size(shared) - ({self.percent} * size + 99) div 100 + 1 AS n_prefix",
            )
        )
        return scratch.save(ranked.filter("n_prefix > 0"))

    def _roots(self, shards: _Shards, scratch: ScratchWorkspace) -> DataFrame:
        """Map each ``set_id`` to the ``root`` that identifies its connected component."""
        search = partial(_find_label_merges, self.percent)
        schema = "a BIGINT, b BIGINT"
        local_edges = scratch.save(
            map_groups(shards.home_searches(), ["shard"], search, schema)
        )
        labels = shards.placed.join(
            local_edges.toDF("set_id", "label"), "set_id", "left"
        )
        labels = labels.selectExpr("set_id", "coalesce(label, set_id) AS label")
        cross_shard_edges = map_groups(
            shards.visits(labels, scratch), ["shard"], search, schema
        )
        # A leader labels its cluster, but may itself have been merged in another cluster's shard.
        chained_edges = local_edges.join(
            local_edges.selectExpr("b AS a").distinct(), "a", "left_semi"
        )
        roots = find_connected_components(
            cross_shard_edges.union(chained_edges), scratch
        )
        set_roots = labels.join(
            roots.withColumnRenamed("node", "label"), "label", "left"
        )
        return set_roots.selectExpr("set_id", "coalesce(root, label) AS root")


@dataclass(frozen=True)
class _Shards:
    """Ranked sets with their prefix shingles and assigned ``leader``, ``shard`` and ``weight``."""

    ranked: DataFrame
    prefixes: DataFrame
    placed: DataFrame
    shard_shingles: int

    @classmethod
    def build(
        cls, ranked: DataFrame, shard_shingles: int, scratch: ScratchWorkspace
    ) -> _Shards:
        # Score by fraction of unique shingles: the original in a near-duplicate group has none.
        ranked = ranked.withColumn("oddness", expr("1 - size(shared) / size"))
        prefixes = ranked.selectExpr(
            "set_id",
            "oddness",
            f"size(shared) + {_SET_WEIGHT} AS weight",
            "slice(shared, 1, n_prefix) AS prefix",
        ).selectExpr("set_id", "oddness", "weight", "explode(prefix) AS shingle")
        leaders = prefixes.groupBy("shingle").agg(
            expr("min(struct(oddness, set_id)) best")
        )
        members = (
            scratch.join_back(prefixes, leaders, "shingle")
            .groupBy("set_id", "weight")
            .agg(F.min("best").set_id.alias("leader"))
        )
        members = scratch.save(members)
        assignments = scratch.join_back(
            members, _count_partitions(members, "leader", shard_shingles), "leader"
        )
        assignments = scratch.save(
            assignments.select(
                "set_id", "leader", "weight", _salted_shard_key("leader")
            )
        )
        return cls(
            ranked, prefixes.select("set_id", "shingle"), assignments, shard_shingles
        )

    def home_searches(self) -> DataFrame:
        """Build the local search input: each shard's sets and leader, both indexed and queried."""
        leaders = self.placed.selectExpr("leader AS set_id", "shard")
        members = self.placed.select("set_id", "shard").union(leaders).distinct()
        roles = members.selectExpr(
            "*", "set_id AS label", "true AS indexed", "true AS is_query"
        )
        return roles.join(self.ranked, "set_id")

    def visits(self, labels: DataFrame, scratch: ScratchWorkspace) -> DataFrame:
        """Build the search input for all similar pairs that differ in both shard and label.

        Such a pair shares a prefix shingle, and at most one of its sets has that shingle's most
        frequent label. Only sets with a different label therefore need routing to other shards.
        """
        assignments = self.placed.join(labels, "set_id").select(
            "set_id", "shard", "label", "weight"
        )
        postings = self.prefixes.join(assignments, "set_id")
        multi_label_shingles = (
            postings.groupBy("shingle", "label")
            .count()
            .groupBy("shingle")
            .agg(
                expr("max(struct(count, label)).label AS majority"),
                expr("count(*) n_labels"),
            )
            .filter("n_labels > 1")
        )
        postings = scratch.save(
            scratch.join_back(postings, multi_label_shingles, "shingle")
        )
        routes = (
            postings.filter("label <> majority")
            .selectExpr("set_id", "label", "weight", "shingle", "shard AS home")
            .join(postings.select("shingle", "shard").distinct(), "shingle")
            .filter("shard <> home")
        )
        routes = scratch.save(
            routes.select("set_id", "shard", "label", "weight").distinct()
        )
        replica_counts = scratch.save(
            _count_partitions(routes, "shard", self.shard_shingles)
        )
        queries = routes.join(replica_counts, "shard").select(
            "set_id", "label", _salted_shard_key("shard")
        )
        salt_expr = "explode(transform(sequence(0, parts - 1), n -> concat(shard, '/', n))) shard"
        replicas = assignments.join(replica_counts, "shard").selectExpr(
            "set_id", "label", salt_expr
        )
        roles = replicas.selectExpr(
            "*", "true AS indexed", "false AS is_query"
        ).unionByName(queries.selectExpr("*", "false AS indexed", "true AS is_query"))
        return roles.join(self.ranked, "set_id")


def _count_partitions(
    sets: DataFrame, group_col: str, shard_shingles: int
) -> DataFrame:
    """Compute each group's partition count, ``parts``, from the total weight of its sets."""
    return sets.groupBy(group_col).agg(
        expr(f"sum(weight) div {shard_shingles} + 1 AS parts")
    )


def _salted_shard_key(group_col: str) -> Column:
    return expr(
        f"concat({group_col}, '/', pmod(xxhash64({group_col}, set_id), parts)) AS shard"
    )


class _ShardSearch:
    """Similarity search in one shard. Pairs with equal ``labels`` are connected, so are skipped."""

    def __init__(self, percent: int, rows: pa.Table):
        sort_keys = [
            ("indexed", "descending"),
            ("oddness", "ascending"),
            ("set_id", "ascending"),
        ]
        rows = rows.sort_by(sort_keys)
        self.percent = percent
        self.labels = rows["label"].to_numpy().copy()
        self._sizes = rows["size"].to_numpy()
        self._n_shared = pc.list_value_length(rows["shared"]).to_numpy()
        self._tokens, self._bounds = flatten_values(rows["shared"]), lengths_to_offsets(
            self._n_shared
        )
        self._queries = np.flatnonzero(rows["is_query"].to_numpy()).tolist()
        self._n_indexed = pc.sum(rows["indexed"]).as_py()

    def links(self) -> Iterator[tuple[int, int, float]]:
        """Yield the labels and similarity of each match between a query and an earlier indexed set.

        The caller may merge ``labels`` between results.
        """
        offsets = self._bounds[: self._n_indexed + 1]
        index = InvertedIndex(self._tokens[: offsets[-1]], offsets)
        for query in self._queries:
            preceding = slice(min(query, self._n_indexed))
            size_sums = self._sizes[preceding] + self._sizes[query]
            min_overlap = -(-self.percent * size_sums // (100 + self.percent))
            eligible = min_overlap <= np.minimum(
                self._n_shared[preceding], self._n_shared[query]
            )
            eligible &= self.labels[preceding] != self.labels[query]
            if not eligible.any():
                continue
            candidate_mask = bytearray(eligible)
            tokens = self._tokens[self._bounds[query] : self._bounds[query + 1]]
            for other, overlap in index.search(
                tokens, int(min_overlap[eligible].min()), candidate_mask
            ):
                if overlap >= min_overlap[other]:
                    yield self.labels[query], self.labels[other], overlap / (
                        size_sums[other] - overlap
                    )
                    candidate_mask[:] = bytes(
                        eligible & (self.labels[preceding] != self.labels[query])
                    )


def _find_similar_pairs(percent: int, shard: pa.Table) -> Columns:
    pairs = list(_ShardSearch(percent, shard).links())
    return {
        "a": [min(a, b) for a, b, _ in pairs],
        "b": [max(a, b) for a, b, _ in pairs],
        "similarity": [similarity for *_, similarity in pairs],
    }


def _find_label_merges(percent: int, shard: pa.Table) -> Columns:
    """Map each merged label ``a`` to ``b``, the label of its component's top-ranked set."""
    search = _ShardSearch(percent, shard)
    labels = search.labels
    original_labels = search.labels.copy()
    for query_label, match_label, _ in search.links():
        in_component = (labels == query_label) | (labels == match_label)
        labels[in_component] = labels[in_component.argmax()]
    changed = labels != original_labels
    return {"a": original_labels[changed], "b": labels[changed]}
