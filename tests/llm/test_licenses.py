import math
import re
import textwrap
from collections import Counter

import pytest

from changeflow.llm.license_templates import LICENSE_KEYWORDS, TEMPLATES
from changeflow.llm.licenses import scan_licenses
from tests.llm.corpora import make_df, make_random_text, collect_sorted_rows

FILES_SCHEMA = "doc_id BIGINT, repo STRING, path STRING, text STRING"


def get_license_text(license_id):
    return " ".join(
        max((text for name, text in TEMPLATES if name == license_id), key=len).split()
    )


def make_file_with_license_header(license_id):
    lines = [
        "Copyright 2020 Made-up Ltd. All rights reserved.",
        *textwrap.wrap(get_license_text(license_id)),
    ]
    return "".join(f"# {line}\n" for line in lines) + f"\n{make_random_text(500, 1)}"


def run_license_scan(spark, rows, *columns, **options):
    return collect_sorted_rows(
        scan_licenses(make_df(spark, rows, FILES_SCHEMA), **options).select(*columns)
    )


def test_each_template_matches_its_own_license(spark):
    assert all(
        any(keyword in text.lower() for keyword in LICENSE_KEYWORDS)
        for _, text in TEMPLATES
    )
    rows = [(n, "r", f"{n}.txt", text) for n, (_, text) in enumerate(TEMPLATES)]
    expected = [(n, name, 1.0) for n, (name, _) in enumerate(TEMPLATES)]
    assert run_license_scan(
        spark, rows, "doc_id", "license", "cosine"
    ) == collect_sorted_rows(expected)


def test_files_use_own_notice_or_inherit_nearest_ancestor_license(spark):
    cases_by_path = {
        "LICENSE": (
            f"MIT License\n\nCopyright someone\n\n{get_license_text('MIT')}",
            "MIT",
            "LICENSE",
        ),
        "main.py": (make_random_text(50, 2), "MIT", "LICENSE"),
        "a/b/c/deep.py": (None, "MIT", "LICENSE"),
        "a/license.py": (
            "def check_license(user): ask for permission",
            "MIT",
            "LICENSE",
        ),
        "a/two.c": (
            make_file_with_license_header("BSD-2-Clause"),
            "BSD-2-Clause",
            "a/two.c",
        ),
        "a/three.c": (
            make_file_with_license_header("BSD-3-Clause"),
            "BSD-3-Clause",
            "a/three.c",
        ),
        "a/end.md": (
            f"{make_random_text(90_000, 3)}\nLicenced under CC BY-NC 4.0.",
            "CC-BY-NC-4.0",
            "a/end.md",
        ),
        "lib/COPYING": (get_license_text("GPL-2.0"), "GPL-2.0", "lib/COPYING"),
        "./lib//x/y.c": ("", "GPL-2.0", "lib/COPYING"),
        "lib/tag.c": ("// SPDX-License-Identifier: LGPL-2.1", "LGPL-2.1", "lib/tag.c"),
        "library/z.c": ("", "MIT", "LICENSE"),
        "lib/own/LICENSE.txt": ("Ask us first.", "NOASSERTION", "lib/own/LICENSE.txt"),
        "lib/own/w.c": ("", "NOASSERTION", "lib/own/LICENSE.txt"),
    }
    rows = [(0, "one", path, text) for path, (text, *_) in cases_by_path.items()] + [
        (0, "two", "lib/y.c", "")
    ]
    expected = [
        (path, *license_info) for path, (_, *license_info) in cases_by_path.items()
    ] + [("lib/y.c", None, None)]
    assert run_license_scan(
        spark, rows, "path", "license", "stated_in"
    ) == collect_sorted_rows(expected)


def test_handles_nulls_ties_and_duplicate_rows(spark):
    rows = [
        (1, "r", "LICENSE-A", "licensed as alpha"),
        (2, "r", "LICENSE-B", "licensed as beta"),
    ]
    rows += [(3, "r", None, None)] * 2 + [
        (None, None, "LICENSE", rows[0][3]),
        (4, None, "x", ""),
    ]
    templates = [("A", "licensed as alpha"), ("B", "licensed as beta")]
    actual = run_license_scan(spark, rows, "doc_id", "license", templates=templates)
    assert actual == [(1, "A"), (2, "B"), (3, "B"), (3, "B"), (4, None), (None, "A")]


def test_empty_input_returns_no_rows(spark):
    assert run_license_scan(spark, [], "*") == []


def test_cosine_similarity_matches_dense_tf_idf_reference(spark):
    templates = [
        ("A", "licensed for any use at any time"),
        ("B", "licensed for private use"),
    ]
    notice = "this is licensed for any use any day"

    def count_terms(text):
        words = re.findall(r"\w+", text)
        return Counter([*words, *zip(words, words[1:], strict=False)])

    def compute_tf_idf(text):
        doc_frequencies = Counter(
            term for _, template in templates for term in count_terms(template)
        )
        return {
            term: (1 + math.log(count))
            * (1 + math.log(3 / (1 + doc_frequencies[term])))
            for term, count in count_terms(text).items()
        }

    a = compute_tf_idf(notice)
    b = compute_tf_idf(templates[0][1])
    cosine = (
        sum(a[t] * b.get(t, 0) for t in a)
        / math.hypot(*a.values())
        / math.hypot(*b.values())
    )
    rows = [(1, "r", "f", notice)]
    actual = run_license_scan(
        spark, rows, "license", "cosine", templates=templates, min_cosine=0.1
    )
    assert actual == [("A", pytest.approx(cosine, abs=1e-4))]
