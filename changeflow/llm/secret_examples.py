"""Synthetic labelled findings to bootstrap a secret scanner until a team has labelled its own.

They are generated from public credential formats and common false positives. Every value is derived
by hashing a row number, and none is a real secret.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, lit, pmod, struct, xxhash64

from changeflow.llm.secret_features import DICTIONARY

# SQL expressions that build values from random strings: ``hex``, ``digits``, ``mixed``
# (alphanumeric), ``base64`` and three dictionary words. ``n`` is a random length from 16 to 64.
_ISSUED_KEY_EXPRS = (
    "'AKIA' || upper(left(mixed, 16))",
    "'ASIA' || upper(left(mixed, 16))",
    "'AIza' || left(mixed, 35)",
    "'ghp_' || left(mixed, 36)",
    "'glpat-' || left(mixed, 20)",
    "'sk-' || left(mixed, n)",
    "'sk_live_' || left(mixed, 24)",
    "'xoxb-' || left(digits, 12) || '-' || left(mixed, 24)",
    "'eyJ' || left(mixed, 33) || '.eyJ' || right(mixed, n) || '.' || substr(mixed, 34, 43)",
    "'-----BEGIN PRIVATE KEY-----\\n' || base64 || '\\n-----END PRIVATE KEY-----'",
)
_HASH_EXPRS = (
    "left(hex, 32)",
    "left(hex, 40)",
    "upper(left(hex, 40))",
    "left(hex, 64)",
)
_RANDOM_STRING_EXPRS = ("left(mixed, n)", "left(base64, n)", "lower(left(mixed, n))")
_PASSWORD_EXPRS = (
    "left(mixed, 6 + n div 8)",
    "left(mixed, 5) || '!' || right(mixed, n div 8) || '#'",
)
_NUMBER_EXPRS = (
    "left(digits, 16)",
    "left(digits, n)",
    "regexp_replace(left(hex, 32), '(.{8})(.{4})(.{4})(.{4})', '$1-$2-$3-$4-')",
)
_IDENTIFIER_EXPRS = (
    "one || initcap(two) || initcap(three)",
    "concat_ws('_', one, two, three, left(digits, 2))",
    "concat_ws('-', one, left(digits, 4), two, three)",
    "concat_ws('/', one, two, 'v2', three)",
    "one || two",
)
_PLACEHOLDER_EXPRS = (
    "upper(concat_ws('_', 'your', one, two, 'here'))",
    "'<' || one || '-' || two || '>'",
    "'$' || '{' || upper(one || '_' || two) || '}'",
    "concat_ws('.', one, two, three)",
    "one || '.get(' || two || ')'",
    "repeat('x', n)",
    "repeat('0', n)",
    "'ghp_' || repeat('X', 36)",
    "'AKIA' || upper(left(mixed, 9)) || 'EXAMPLE'",
)

# The text before and after a value.
_SECRET_CONTEXTS = (
    ('token = "', '"'),
    ("API_KEY=", ""),
    ('"client_secret": "', '",'),
    ("password: ", ""),
    ("db_password = '", "'"),
    ("aws_secret_access_key = ", ""),
    ("Authorization: Bearer ", ""),
    ("the access token is ", " for now"),
    ("postgres://service:", "@db.internal/orders"),
)
_BENIGN_CONTEXTS = (
    ("commit ", ""),
    ('sha256 = "', '"'),
    ('"integrity": "', '",'),
    ("checksum: ", ""),
    ("request_id=", "&page=2"),
    ("data:image/png;base64,", '">'),
    ('public_key = "', '"'),
)
_PROSE_CONTEXTS = (
    ("", ""),
    ("and then we saw ", " in the log"),
    ("(", ")"),
    ('name = "', '"'),
)
_PATHS = (
    "",
    "src/app.py",
    "notes.txt",
    "deploy/.env",
    "config/prod.yaml",
    "tests/test_api.py",
)
_GENERATED_PATHS = ("package-lock.json", "docs/usage.md")

# (value expressions, contexts, label), where label 1 marks a secret.
_EXAMPLE_CATEGORIES = (
    (_ISSUED_KEY_EXPRS, _SECRET_CONTEXTS, 1),
    (_ISSUED_KEY_EXPRS, _PROSE_CONTEXTS, 1),
    (_HASH_EXPRS, _SECRET_CONTEXTS, 1),
    (_RANDOM_STRING_EXPRS + _PASSWORD_EXPRS, _SECRET_CONTEXTS, 1),
    (_HASH_EXPRS + _RANDOM_STRING_EXPRS + _NUMBER_EXPRS, _BENIGN_CONTEXTS, 0),
    (_HASH_EXPRS + _NUMBER_EXPRS + _IDENTIFIER_EXPRS, _PROSE_CONTEXTS, 0),
    (_PLACEHOLDER_EXPRS + _IDENTIFIER_EXPRS, _SECRET_CONTEXTS, 0),
    (_PLACEHOLDER_EXPRS + _RANDOM_STRING_EXPRS, _PROSE_CONTEXTS, 0),
)


def generate_training_findings(
    spark: SparkSession, count: int = 4000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` findings with ``value``, ``before``, ``after``, ``path`` and ``label``."""

    def choose_by_hash(choices: Sequence[Column], salt: str) -> Column:
        return array(*choices)[pmod(xxhash64("hex", lit(salt)), lit(len(choices)))]

    def build_finding(
        value_exprs: Sequence[str], contexts: Sequence[tuple[str, str]], label: int
    ) -> Column:
        paths = _PATHS if label else _PATHS + _GENERATED_PATHS
        return struct(
            choose_by_hash([F.expr(expr) for expr in value_exprs], "value").alias(
                "value"
            ),
            choose_by_hash([lit(before) for before, _ in contexts], "place").alias(
                "before"
            ),
            choose_by_hash([lit(after) for _, after in contexts], "place").alias(
                "after"
            ),
            choose_by_hash([lit(path) for path in paths], "path").alias("path"),
            lit(label).alias("label"),
        )

    word_template = f"split('{' '.join(DICTIONARY)}', ' ')[pmod(xxhash64(hex, '%s'), {len(DICTIONARY)})]"
    random_inputs_df = (
        spark.range(count)
        .selectExpr(f"sha2(concat_ws('/', {seed}, id), 512) AS hex")
        .selectExpr("hex", "base64(unhex(hex || sha2(hex, 256))) AS wrapped")
        .selectExpr(
            "hex",
            "translate(hex, 'abcdef', '135780') AS digits",
            "regexp_replace(wrapped, '[^A-Za-z0-9+/]', '') AS base64",
            "regexp_replace(wrapped, '[^A-Za-z0-9]', '') AS mixed",
            "16 + pmod(hash(hex), 49) AS n",
            *[f"{word_template % name} AS {name}" for name in ("one", "two", "three")],
        )
    )
    finding = choose_by_hash(
        [build_finding(*category) for category in _EXAMPLE_CATEGORIES], "family"
    )
    return random_inputs_df.select(inline(array(finding)))
