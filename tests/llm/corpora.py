"""Small synthetic test corpora and reference implementations of the operators."""

import random
import re
from importlib.resources import files

DOCS_SCHEMA = "doc_id BIGINT, text STRING"
# Column names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMNS = (
    "row_id",
    "row_hash",
    "others",
    "score",
    "matches",
    "size",
    "path",
    "a.b",
    "gaps",
)


def make_random_text(n_words, seed):
    """Generate random words; texts with different seeds share no word sequences."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("aeioubdkmnrstö", k=5)) for _ in range(n_words))


def apply_random_edits(text, n_edits, seed):
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def make_df(spark, rows, schema=DOCS_SCHEMA):
    """Create a DataFrame with extra columns that collide with the operators' internal names."""
    df = spark.createDataFrame(list(rows), schema)
    extra_cols = [
        f"'kept {name}' AS `{name}`"
        for name in CONFLICTING_COLUMNS
        if name not in df.columns
    ]
    return df.coalesce(3).selectExpr("*", *extra_cols)


def collect_sorted_rows(result):
    """Collect all rows as tuples in a deterministic, null-safe order."""
    rows = result.collect() if hasattr(result, "collect") else result
    return sorted(map(tuple, rows), key=repr)


def get_shingles(text, size=5):
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, 1))
        if words
    }


def load_reference_sql(name):
    return (files("changeflow.llm") / "sql" / f"{name}.sql").read_text("utf-8")
