"""SQL feature expressions that distinguish credentials from hashes, identifiers and placeholders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    floor,
    greatest,
    least,
    left,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    right,
    substring_index,
)

# Common words in identifiers and placeholders, in alphabetical order.
DICTIONARY = """
    abstract access account action adapter address admin application array auth base bean buffer
    build bundle button cache callback change class client code column component config connection
    container content context controller count create customer data default delete demo document
    dummy element encode engine error event example exception factory fake field file filter format
    function goes handler header helper here image index input insert instance interface item key
    length library link list listener load local main manager message method model module name node
    number object option output package page parser password path placeholder processor project
    property provider proxy query reader record redacted release replace report request resource
    response result sample schema secret server service session setting source state storage stream
    string system table template test text thread time todo token type update user util value
    version view window worker writer your
""".split()

# Key prefixes used by well-known issuers.
ISSUER_PREFIXES = (
    "AKIA|ASIA|AIza|SG[.]|eyJ|gh[oprsu]_|github_pat_|glpat-|hf_|npm_|pypi-|[rs]k_live_|sk-"
    "|xox[abps]-|-----BEGIN"
)

# Keywords that appear near credentials and near benign random strings, respectively.
_SECRET_WORD_PATTERN = r"auth(?!or\b)|bearer|credential|key|passw|pwd|secret|token"
_BENIGN_WORD_PATTERN = (
    r"base64|checksum|commit|digest|etag|hash|integrity|md5|public|revision|\bsha-?\d|uuid|version"
    r"|(?<![a-z])id\b"
)
_PLACEHOLDER_WORD_PATTERN = r"dummy|example|fake|placeholder|sample"
# Path patterns for files that usually contain dummy or generated values, and for config files.
_BENIGN_PATH_PATTERN = (
    r"(^|[/_.-])(docs?|examples?|fixtures?|lock|mocks?|samples?|sum|tests?)([/_.-]|$)"
)
_CONFIG_PATH_PATTERN = (
    r"config|credential|deploy|secret|settings|[.](env|ini|pem|properties|ya?ml)"
)


def extract_secret_features(
    value: Column, before: Column, after: Column, path: Column
) -> Column:
    """Return a candidate's features as an array of small integers, with ratios quantized to 0-20.

    ``before`` and ``after`` are the surrounding context; only nearby text on the same line is used.
    Nulls are treated as empty strings.
    """
    value, before, after, path = (
        coalesce(c, lit("")) for c in (value, before, after, path)
    )
    before = lower(substring_index(right(before, lit(32)), "\n", -1))
    after = lower(substring_index(left(after, lit(24)), "\n", 1))
    length = F.length(value)

    def quantize_ratio(count: Column) -> Column:
        return floor(count / greatest(length, lit(1)) * 20)

    def compute_coverage(pattern: str) -> Column:
        return quantize_ratio(length - F.length(regexp_replace(value, pattern, "")))

    features = {
        "length": least(length, lit(128)),
        "transitions": quantize_ratio(
            regexp_count(value, lit("[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+"))
        ),
        "dictionary": compute_coverage(
            "(?i)" + "|".join(sorted(DICTIONARY, key=len, reverse=True))
        ),
        "digits": compute_coverage("[0-9]"),
        "hexadecimal": compute_coverage("[0-9a-fA-F-]"),
        "upper_case": compute_coverage("[A-Z]"),
        "repeats": compute_coverage(r"(.)(?=\1)"),
        "is_code": value.rlike(r"^[$%<{]|[(\[]|^[a-z_]+([./][a-z_]+)+"),
        "issuer_prefix": value.rlike(f"^({ISSUER_PREFIXES})"),
        "harmless_word": before.rlike(_BENIGN_WORD_PATTERN),
        "secret_word": before.rlike(_SECRET_WORD_PATTERN)
        | after.startswith("@") & before.contains("://"),
        "assigned": before.rlike(r"""[=:] ?["']?$"""),
        "placeholder_word": concat(before, lower(value)).rlike(
            f"({_PLACEHOLDER_WORD_PATTERN})(?![.])"
        ),
        "path": lower(path).rlike(_CONFIG_PATH_PATTERN).cast("int")
        - lower(path).rlike(_BENIGN_PATH_PATTERN).cast("int"),
    }
    return array(*[feature.cast("int") for feature in features.values()])
