"""Finding credentials in text, with SQL functions alone.

A deliberately generous pattern proposes candidates, and a random forest that has learned from
labelled findings removes the false positives.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    expr,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from changeflow.llm.corpus import (
    ROW_KEY,
    unpack_extra_columns,
    row_key,
    repartition_if_small,
    pack_extra_columns,
)
from changeflow.llm.forest import RandomForest
from changeflow.llm.secret_features import extract_secret_features
from changeflow.plans.frames import with_columns_computed_once

CANDIDATE_PATTERN = "|".join(
    [
        # A private key block.
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[\w+/=\s\\]++(?:-----END [A-Z ]{1,40}-----)?",
        # A long token that is not just a word; dots may join the parts of a signed token.
        r"(?<![\w+/-])(?=[\w+/-]{16})(?![A-Z]?[a-z]++(?![\w+/-])|[A-Z]{1,19}+(?![\w+/-]))"
        r"[\w+/-]++(?:\.[\w-]{16,}+){0,2}(?:==?(?![\w=]))?+(?!=)",
        # The password in a URL.
        r"""(?<=:)[^\s:/@"']{6,}+(?=@)""",
        # Any other assigned value.
        r"""(?<=[=:] ?["']?)[^\s"'/=][^\s"',;]{7,}+""",
    ]
)


@dataclass(frozen=True)
class SecretScanner:
    """A candidate is a secret if the forest gives it ``threshold`` or more."""

    forest: RandomForest
    threshold: float = 0.5

    @classmethod
    def fit(
        cls, findings: DataFrame, n_trees: int = 24, depth: int = 7
    ) -> SecretScanner:
        """Learn from reviewed findings: ``value``, ``before``, ``after``, ``path`` and ``label``.

        Label 1 is a real secret. Null strings are empty, and rows with a null label are ignored.
        Without findings nothing is known to be harmless, so every candidate counts as a secret.
        """
        features = extract_secret_features(
            *map(col, ("value", "before", "after", "path"))
        )
        examples = findings.select(features.alias("features"), col("label").cast("int"))
        return cls(RandomForest.fit(examples, n_trees, depth))

    def findings(self, docs: DataFrame, path_column: str | None = None) -> DataFrame:
        """One row per candidate: ``doc_id``, ``start``, ``length``, ``score`` and ``is_secret``.

        ``start`` counts code points from 0. The value appears only as ``value_sha256``, so the
        report leaks nothing. A null text has no candidates, a null path is empty, and ids may be
        null or repeated. Rows that are equal in id, text and path are reported once.
        """
        rows = repartition_if_small(docs).select(
            "doc_id", "text", _path(path_column).alias("path")
        )
        candidates = (
            self._scanned(rows)
            .filter(size("candidates") > 0)
            .select("doc_id", *row_key("doc_id", "text", "path"), "candidates")
            .select(
                "doc_id", *ROW_KEY, posexplode("candidates").alias("place", "found")
            )
            .selectExpr(
                "* EXCEPT (found)",
                "found.gap",
                "found.score",
                "length(found.value) AS length",
                "sha2(found.value, 256) AS value_sha256",
            )
            .distinct()
        )
        end = F.sum(expr("gap + length")).over(
            Window.partitionBy(ROW_KEY).orderBy("place")
        )
        return candidates.select(
            "doc_id",
            (end - col("length")).alias("start"),
            "length",
            "value_sha256",
            "score",
            (col("score") >= self.threshold).alias("is_secret"),
        )

    def redact(
        self, docs: DataFrame, path_column: str | None = None, mask: str = "[REDACTED]"
    ) -> DataFrame:
        """All rows and columns of ``docs``, with ``mask`` in place of each secret in ``text``.

        Everything happens within the row, with no shuffle. A null text stays null.
        """
        path = col("others")[path_column].cast("string") if path_column else lit("")
        scanned = self._scanned(
            pack_extra_columns(repartition_if_small(docs)).withColumn("path", path)
        )

        def rejoined(gap: Column, found: Column) -> Column:
            shown = when(found.score >= self.threshold, mask).otherwise(found.value)
            return concat_ws("", gap, shown)

        redacted = array_join(zip_with("gaps", "candidates", rejoined), "")
        return unpack_extra_columns(
            scanned.withColumn("text", coalesce(redacted, "text")), docs
        )

    def _scanned(self, rows: DataFrame) -> DataFrame:
        """Add the scored ``candidates`` and the ``gaps`` around them, which are null if none."""
        rows = with_columns_computed_once(
            rows, matches=regexp_extract_all("text", lit(CANDIDATE_PATTERN), 0)
        )
        gaps = when(size("matches") > 0, split("text", CANDIDATE_PATTERN))

        def described(value: Column, place: Column) -> Column:
            before = col("gaps")[place]
            after = col("gaps")[place + 1]
            features = extract_secret_features(value, before, after, col("path"))
            return struct(
                value.alias("value"), length(before).alias("gap"), features.alias("x")
            )

        def scored(found: Column) -> Column:
            return found.withField(
                "score", self.forest.probability(found.x)
            ).dropFields("x")

        candidates = transform(transform("matches", described), scored)
        return with_columns_computed_once(
            with_columns_computed_once(rows, gaps=gaps), candidates=candidates
        )


def _path(column: str | None) -> Column:
    return col(column).cast("string") if column else lit("")
