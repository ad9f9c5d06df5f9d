"""Detect each file's license from its own notices, or else the nearest ancestor license file.

Notices are matched to templates by cosine similarity of sparse TF-IDF vectors over unigrams and
bigrams. The full text is scanned, since many files declare their license at the end.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    isnotnull,
    lit,
    log,
    lower,
    max_by,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    sqrt,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from changeflow.llm.corpus import repartition_if_small
from changeflow.llm.license_templates import LICENSE_KEYWORDS, TEMPLATES
from changeflow.llm.scratch import ScratchWorkspace, persist_result
from changeflow.plans.frames import with_columns_computed_once, create_small_df
from changeflow.plans.skew import salted_join

# The SPDX value for license terms that are present but could not be identified.
UNRECOGNISED = "NOASSERTION"
_LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[sc]e|copying)([-_][^/.]*(\.\d+)?)?(\.(lesser|md|rst|txt))?$"
)


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    keywords: Sequence[str] = LICENSE_KEYWORDS,
    min_cosine: float = 0.55,
) -> DataFrame:
    """Detect the license of each row in ``files`` (``doc_id``, ``repo``, ``path``, ``text``).

    Returns the identifier columns with ``license``, its ``cosine`` similarity, and ``stated_in``:
    the path of the file itself, or of the license file it inherits from. All three are null if no
    license applies. A license file that matches no template is ``NOASSERTION``, and overrides
    licenses in parent directories.

    ``templates`` holds (identifier, text) pairs. They are matched against each line and paragraph
    that contains one of the lower-case ``keywords``, and against the full text of license files.
    If a file or directory has several matches, the one with the most matching text is selected,
    with ties going to the greater identifier.

    A null text has no notices. A null path is treated as being in the root directory, and a null
    repository inherits nothing. Each input row, including duplicates, produces one output row.
    """
    with ScratchWorkspace(files.sparkSession, "license-notices") as scratch:
        scanned = scratch.save(_with_notices(repartition_if_small(files), keywords))
        candidates = scanned.filter(size("notices") > 0).withColumn(
            "key", xxhash64("notices")
        )
        # Deduplicate so that a header shared by millions of files is matched once. This also leaves
        # the notices partitioned by key, so their terms are counted without another shuffle.
        distinct_notices = candidates.select("key", "notices").dropDuplicates(["key"])
        matches = _find_best_matches(distinct_notices, templates, min_cosine)
        classified = scratch.join_back(
            candidates.drop("notices"), matches, "key", "left"
        ).drop("key")
        classified = classified.unionByName(
            scanned.filter(size("notices") == 0).drop("notices"), True
        )
        unmatched_sql = (
            f"named_struct('evidence', 0D, 'license', '{UNRECOGNISED}', 'cosine', 0D)"
        )
        declared = expr(f"coalesce(best, if(is_license_file, {unmatched_sql}, NULL))")
        declared = declared.withField("stated_in", col("path"))
        classified = persist_result(
            classified.withColumn("own", declared).drop("best"), "licenses"
        )
    joined = salted_join(
        classified,
        _resolve_inherited_licenses(classified),
        ["repo", "directory"],
        "path",
        "left",
    )
    return joined.selectExpr("*", "coalesce(own, inherited) AS found").select(
        "doc_id", "repo", "path", "found.license", "found.cosine", "found.stated_in"
    )


def _with_notices(files: DataFrame, keywords: Sequence[str]) -> DataFrame:
    def has_keyword(text: Column) -> Column:
        return reduce(or_, [text.contains(keyword) for keyword in keywords])

    path = coalesce("path", lit(""))
    text = col("lowered")
    is_license_file = path.rlike(_LICENSE_FILE_PATTERN)
    full_text = array(when(is_license_file, text))
    passages = concat(split(text, r"\n"), split(text, r"\n[ \t\r]*+\n"), full_text)
    notices = when(has_keyword(text), array_distinct(F.filter(passages, has_keyword)))
    segments = split(path, "/")
    segments = F.filter(
        F.slice(segments, 1, size(segments) - 1), lambda name: ~name.isin("", ".")
    )
    rows = with_columns_computed_once(
        files.select("doc_id", "repo", "path", "text"), lowered=lower("text")
    )
    return rows.select(
        "doc_id",
        "repo",
        "path",
        array_join(segments, "/").alias("directory"),
        is_license_file.alias("is_license_file"),
        notices.otherwise(array()).alias("notices"),
    )


def _compute_term_frequencies(passages: DataFrame, keys: list[str]) -> DataFrame:
    """Compute log-scaled ``tf`` per passage and ``term``. Normalizes "V2.0" to "version 2"."""
    normalized = replace(lower("text"), lit("licenc"), lit("licens"))
    normalized = regexp_replace(normalized, r"(\b|(?<=gpl))v\.? ?(?=\d)", " version ")
    normalized = regexp_replace(normalized, r"(?<=\d)\.0\b", "")
    words = regexp_extract_all(normalized, lit(r"\d++\.\d++|[\p{L}\d]++"), 0)
    bigrams_sql = (
        "transform(slice(words, 2, size(words)), (word, i) -> words[i] || ' ' || word)"
    )
    terms = with_columns_computed_once(passages, words=words).selectExpr(
        *keys, f"explode(words || {bigrams_sql}) term"
    )
    return terms.groupBy(*keys, "term").agg((1 + log(count("*"))).alias("tf"))


def _find_best_matches(
    distinct_notices: DataFrame, templates: Sequence[tuple[str, str]], min_cosine: float
) -> DataFrame:
    """Return the ``best`` match among each ``key``'s ``notices``, if any reaches ``min_cosine``."""
    rows = [(template_id, *template) for template_id, template in enumerate(templates)]
    templates_df = create_small_df(
        distinct_notices.sparkSession, "template INT, license STRING, text STRING", rows
    )

    def idf(n_templates: Column) -> Column:
        return 1 + log((1 + len(templates)) / (1 + n_templates))

    by_term = Window.partitionBy("term")
    by_template = Window.partitionBy("template")
    postings = (
        _compute_term_frequencies(templates_df, ["template", "license"])
        .withColumn("weight", col("tf") * idf(count("*").over(by_term)))
        .withColumn(
            "unit", col("weight") / sqrt(F.sum(F.pow("weight", 2)).over(by_template))
        )
        .groupBy("term")
        .agg(collect_list(struct("template", "license", "unit")).alias("postings"))
    )
    passages = distinct_notices.select(
        "key", posexplode("notices").alias("passage", "text")
    )
    # Safe to broadcast: the postings are as small as the templates already in driver memory.
    weighted = (
        _compute_term_frequencies(passages, ["key", "passage"])
        .join(broadcast(postings), "term", "left")
        .withColumn("weight", col("tf") * idf(zeroifnull(array_size("postings"))))
    )
    # Compute each passage's squared norm in the same aggregation, under a null template.
    self_posting = "named_struct('template', NULL, 'license', NULL, 'unit', weight)"
    dot_products = (
        weighted.selectExpr(
            "*", f"inline(concat(coalesce(postings, array()), array({self_posting})))"
        )
        .groupBy("key", "passage", "template", "license")
        .agg(F.round(F.sum(expr("weight * unit")), 6).alias("evidence"))
    )
    squared_norm = F.max(expr("if(template IS NULL, evidence, NULL)"))
    norm = sqrt(squared_norm.over(Window.partitionBy("key", "passage")))
    # Ranking by dot product picks the top cosine within a passage and the longer match across them.
    return (
        dot_products.withColumn("cosine", F.round(col("evidence") / norm, 4))
        .filter(isnotnull("template") & (col("cosine") >= min_cosine))
        .groupBy("key")
        .agg(F.max(struct("evidence", "license", "cosine")).alias("best"))
    )


def _resolve_inherited_licenses(classified: DataFrame) -> DataFrame:
    """Resolve ``inherited`` per directory from its own license file or its nearest ancestor's."""
    licenses_by_dir = classified.filter("is_license_file").groupBy(
        "repo", col("directory").alias("ancestor")
    )
    ancestors = (
        classified.select("repo", "directory")
        .distinct()
        .selectExpr("*", "explode(sequence(0, size(split(directory, '/')))) AS depth")
        .selectExpr("*", "substring_index(directory, '/', depth) AS ancestor")
    )
    candidates = ancestors.join(
        licenses_by_dir.agg(F.max("own").alias("own")), ["repo", "ancestor"]
    )
    return candidates.groupBy("repo", "directory").agg(
        max_by("own", "depth").alias("inherited")
    )
