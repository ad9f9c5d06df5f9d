"""Extract the main text of web pages by diffing each against the pages at neighbouring URLs.

Pages with adjacent paths on a host share a template. Lines they have in common, in the same order,
are treated as template, and the rest as content. Diffing cannot detect boilerplate that varies
between pages, such as ads and comments, so lines that the markup identifies as boilerplate are also
removed. Nor can it distinguish a template from a sentence that two articles happen to share, so
prose that the markup places inside the article is always kept.

Only line hashes are shuffled to pair and align pages. The HTML is shuffled once, at the end.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    exists,
    isnull,
    lead,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract,
    regexp_replace,
    rtrim,
    size,
    spark_partition_id,
    struct,
    trim,
    zip_with,
)
from xxhash import xxh3_64_intdigest

from changeflow.llm.corpus import ROW_KEY, row_key, repartition_if_small
from changeflow.llm.html_lines import Zone, parse_page
from changeflow.llm.scratch import ScratchWorkspace, persist_result
from changeflow.llm.tasks import Columns, map_chunks
from changeflow.plans.frames import earliest_per_key

# Row offsets, in URL order, of the neighbours that each page is compared with.
_NEIGHBOUR_OFFSETS = (-2, -1, 1, 2)
_URL_PATTERN = r"^(?:[a-zA-Z][\w+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:]*)(?::\d*)?([^#]*)"


def extract_main_text(pages: DataFrame, min_votes: int = 2) -> DataFrame:
    """Extract the main text of ``pages`` (``page_id``, ``url``, ``html``), one line per block.

    A page's neighbours are the two before and the two after it in path order, excluding duplicates
    of the page. A line is template if it aligns with at least ``min_votes`` neighbours, or with all
    of them if there are fewer. Returns ``page_id``, ``url``, ``text`` and ``n_template_lines``, the
    number of lines removed by diffing.

    Null HTML yields empty text. A page with a null URL, or the only page on its host, is cleaned
    using markup alone. Ids may be null or duplicated; each input row produces one output row.
    """
    if not 1 <= min_votes <= len(_NEIGHBOUR_OFFSETS):
        raise ValueError(f"quorum must be from 1 to {len(_NEIGHBOUR_OFFSETS)}")
    keyed = repartition_if_small(pages).select(
        "page_id",
        "url",
        *row_key("page_id", "url", "html"),
        make_valid_utf8("html").alias("html"),
    )
    with ScratchWorkspace(pages.sparkSession, "page-pairs") as scratch:
        fingerprints = map_chunks(
            keyed.select(*ROW_KEY, *_parse_host_and_path("url"), "html").filter(
                "host <> ''"
            ),
            _fingerprint_pages,
            "signature BIGINT, lines ARRAY<BIGINT>",
            carry=[*ROW_KEY, "host", "path"],
            sized_by="html",
        )
        fingerprints = scratch.save(fingerprints.filter(size("lines") > 0).distinct())
        unique_pages = earliest_per_key(fingerprints, ["host", "path"], ROW_KEY).select(
            "host", "path", struct("signature", "lines").alias("page")
        )
        aligned = map_chunks(
            fingerprints.join(
                _find_neighbours(unique_pages, scratch), ["host", "path"]
            ),
            partial(_find_shared_lines, min_votes),
            "shared ARRAY<INT>",
            carry=ROW_KEY,
            sized_by="path",
        )
        shared_lines = persist_result(
            aligned.filter(size("shared") > 0), "template-lines"
        )
    return map_chunks(
        keyed.join(shared_lines.hint("shuffle_hash"), ROW_KEY, "left").drop(*ROW_KEY),
        _extract_chunk_text,
        "text STRING, n_template_lines BIGINT",
        carry=["page_id", "url"],
        sized_by="html",
    )


def longest_common_subsequence(
    first: Sequence[int], second: Sequence[int]
) -> list[int]:
    """Return the ascending indices in ``first`` of a longest common subsequence with ``second``."""
    common = set(first).intersection(second)
    indices = [i for i, value in enumerate(first) if value in common]
    first, second = [first[i] for i in indices], [v for v in second if v in common]
    if first == second:
        return indices
    return [indices[i] for i in _hirschberg(np.array(first), np.array(second))]


def _hirschberg(first: np.ndarray, second: np.ndarray) -> list[int]:
    """Find the LCS indices in ``first`` using Hirschberg's linear-space algorithm."""
    if len(first) == 1 or not len(second) or np.array_equal(first, second):
        return np.flatnonzero(np.isin(first, second)).tolist()
    mid = len(first) // 2
    forward = _lcs_lengths(first[:mid], second)
    backward = _lcs_lengths(first[mid:][::-1], second[::-1])[::-1]
    split = (forward + backward).argmax()
    right_indices = _hirschberg(first[mid:], second[split:])
    return _hirschberg(first[:mid], second[:split]) + [mid + i for i in right_indices]


def _lcs_lengths(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return the LCS length of ``first`` with each prefix of ``second``."""
    lengths = np.zeros(len(second) + 1, np.int32)
    for value in first:
        extended = np.where(second == value, lengths[:-1] + 1, lengths[1:])
        lengths[1:] = np.maximum.accumulate(extended)
    return lengths


def _parse_host_and_path(url_col: str) -> list[Column]:
    """Parse host and path. Keep the query, which may identify the page, minus tracking params."""
    host, path = (
        regexp_extract(trim(make_valid_utf8(url_col)), _URL_PATTERN, group)
        for group in (1, 2)
    )
    path = regexp_replace(path, r"(?<=[?&])(utm_\w+|ref|fbclid|gclid)=[^&]*&?", "")
    return [lower(host).alias("host"), rtrim(path, lit("/?&")).alias("path")]


def _find_neighbours(pages: DataFrame, scratch: ScratchWorkspace) -> DataFrame:
    """Return the neighbouring pages in path order, as ``nearby``, for each host and path.

    Pages are range-partitioned so that a large host is not sorted by a single task. Only the few
    pages at range boundaries are shuffled again, to find their neighbours in adjacent ranges.
    """
    partitioned = pages.repartitionByRange("host", "path").withColumn(
        "range", spark_partition_id()
    )

    def collect_neighbours(*partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy("path")
        return array(
            *[lead("page", offset).over(window) for offset in _NEIGHBOUR_OFFSETS]
        )

    within_range = scratch.save(partitioned).withColumn(
        "nearby", collect_neighbours("range", "host")
    )
    is_boundary = exists("nearby", isnull)
    boundary_df = within_range.filter(is_boundary).withColumn(
        "beyond", collect_neighbours("host")
    )
    boundary_df = boundary_df.withColumn(
        "nearby", zip_with("nearby", "beyond", lambda a, b: coalesce(a, b))
    )
    return (
        within_range.filter(~is_boundary)
        .union(boundary_df.drop("beyond"))
        .select("host", "path", "nearby")
    )


def _hash(text: str) -> int:
    return xxh3_64_intdigest(text.encode()) >> 1


def _fingerprint_pages(chunk: pa.RecordBatch) -> Columns:
    """Compute each page's line hashes and a content signature independent of its URL and ads."""
    signatures, line_hashes = [], []
    for html in chunk["html"].to_pylist():
        heading, lines = parse_page(html or "")
        texts = (line.text for line in lines if line.zone != Zone.FURNITURE)
        signatures.append(_hash(heading + max(texts, key=len, default="")))
        line_hashes.append([_hash(line.text) for line in lines])
    return {"signature": signatures, "lines": line_hashes}


def _find_shared_lines(min_votes: int, chunk: pa.RecordBatch) -> Columns:
    shared = []
    for row in chunk.select(["signature", "lines", "nearby"]).to_struct_array():
        signature, lines, neighbours = row.as_py().values()
        neighbour_lines = [
            page["lines"]
            for page in neighbours
            if page and page["signature"] != signature
        ]
        votes = Counter(
            i
            for other in neighbour_lines
            for i in longest_common_subsequence(lines, other)
        )
        shared.append(
            [i for i, n in votes.items() if n >= min(min_votes, len(neighbour_lines))]
        )
    return {"shared": shared}


def _extract_chunk_text(chunk: pa.RecordBatch) -> Columns:
    texts, template_counts = [], []
    for html, shared in zip(
        chunk["html"].to_pylist(), chunk["shared"].to_pylist(), strict=True
    ):
        _, lines = parse_page(html or "")
        template_indices = {i for i in shared or () if not lines[i].is_prose}
        content_lines = (
            line for i, line in enumerate(lines) if i not in template_indices
        )
        texts.append(
            "\n".join(
                line.text for line in content_lines if line.zone != Zone.FURNITURE
            )
        )
        template_counts.append(len(template_indices))
    return {"text": texts, "n_template_lines": template_counts}
