from decimal import Decimal

from pyspark.sql.functions import explode, isnotnull

from changeflow.functions import json_values
from tests.helpers import as_dicts, assert_rows_equal, make_df


def parsed(spark, json_strings):
    df = make_df(spark, "text STRING", [(text,) for text in json_strings])
    return json_values.parse_json_objects(df, object="text")


def test_parser_accepts_only_a_single_complete_json_object(spark):
    valid_inputs = ["{}", ' {"a" : 1}\n', '{"a":"]"}']
    # Synthetic inputs that are intentionally invalid.
    invalid_inputs = [
        None,
        "",
        "null",
        "42",
        "[{}]",
        '{"a":',
        "{'a':1}",
        '{"a":1} x',
        "{}{}",
        "{},{}",
        "{}]",
        '{},"changeflow: end of text"',
    ]
    result_df = parsed(spark, valid_inputs + invalid_inputs).select(
        "text", isnotnull("object")
    )
    assert_rows_equal(
        result_df,
        [(text, text in valid_inputs) for text in valid_inputs + invalid_inputs],
    )


def test_typed_accessors_return_null_on_type_mismatch(spark):
    expected = {
        '{"a":3}': (3, None, None, Decimal("3.00")),
        '{"a":"3"}': (None, "3", None, None),
        '{"a":2.675}': (None, None, None, Decimal("2.68")),
        '{"a":-0.005}': (None, None, None, Decimal("-0.01")),
        '{"a":true}': (None, None, True, None),
        '{"a":null}': (None, None, None, None),
        '{"a":{"a":1}}': (None, None, None, None),
        '{"A":1}': (None, None, None, None),
        '{"a":9223372036854775807}': (2**63 - 1, None, None, None),
        '{"a":9223372036854775808}': (None, None, None, None),
    }
    result_df = parsed(spark, expected).select(
        "text",
        json_values.integer_at("object", "$.a"),
        json_values.string_at("object", "$.a"),
        json_values.boolean_at("object", "$.a"),
        json_values.number_at("object", "$.a", "decimal(6,2)"),
    )
    assert_rows_equal(result_df, [(text, *values) for text, values in expected.items()])


def test_text_at_preserves_precision_and_strips_trailing_zeros(spark):
    expected = {
        "1.50": "1.5",
        "2.00": "2",
        "100": "100",
        "0.00000001": "0.00000001",
        "12345678901234567890.123456": "12345678901234567890.123456",
        "1.5E3": "1500",
        "2.5e-7": "0.00000025",
        "false": "false",
        '" caf\\u00e9\\n"': " café\n",
        '"null"': "null",
        "null": None,
    }
    parsed_df = parsed(spark, [f'{{"a":{value}}}' for value in expected])
    assert_rows_equal(
        parsed_df.select(json_values.text_at("object", "$.a")),
        [(text,) for text in expected.values()],
    )


def test_json_type_identifies_each_value_type(spark):
    text = '{"string":"","number":1.5,"boolean":true,"null":null,"object":{"a":1},"array":[]}'
    fields_df = parsed(spark, [text]).select(explode(json_values.fields_at("object")))
    rows = as_dicts(
        fields_df.select("key", json_values.json_type("value").alias("type"))
    )
    assert len(rows) == 6
    assert all(row["key"] == row["type"] for row in rows)
