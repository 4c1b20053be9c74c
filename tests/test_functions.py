import pytest
from pyspark.sql import functions as F

from placekin.functions import codes, numbers, text

CASES = {
    codes.locale_class: {
        "US:ST:CA": "US:ST",
        "US:ST:CA:CO": "US:ST:CO",
        "US:ST:CA:CO:037": "US:ST:CO",
        "US:ST:CA:CO:037:TR:9": "US:ST:CO:TR",
        "US": "US",
        "US:ST": "US:ST",
        "US::CA": "US::CA",
    },
    codes.parent_locale: {
        "US:ST:CA": "US",
        "US:ST:CA:CO:037": "US:ST:CA",
        "US": None,
        "US:ST:CA:CO": None,
        "::": "",
    },
    codes.clean_dimension: {
        "S>a>b": "a>b",
        "S>a": "a",
        "a": "a",
        "S>": "",
        "\U0001f3d4>\u00e9": "\u00e9",
    },
    codes.study_id: {"S>a>b": "S", ">a": "", "a": None},
    codes.calendar_year: {
        "Y1:2019": 2019,
        "y1:2019": None,
        "Y5:2019": None,
        "Y1:2019\n": None,
        "Y1:201": None,
    },
    codes.dataset_id: {"A.B:RATE:X": "A.B", "plain": "plain"},
    codes.name_stem: {
        "ZZ.STAT.X.tsv": "ZZ",
        "a.b/ZZ.X.tsv": "ZZ",
        "folder/": "",
        "name": "name",
        None: None,
    },
    numbers.parse_decimal: {
        " 1e3 ": 1000.0,
        "+.5": 0.5,
        "5.": 5.0,
        "2E-04": 0.0002,
        "-0": 0.0,
    }
    | dict.fromkeys(
        [
            "n/a",
            "NaN",
            "inf",
            "1,234",
            "12.5d",
            "1e999",
            "0x10",
            "\t1",
            "1\u2028",
            ".",
            "",
            None,
        ]
    ),
    text.is_blank: {"": True, " \t ": True, "\u00a0": False, " a": False},
    text.csv_fields: {
        "a,,c,": ["a", "", "c", ""],
        '"a,""b""",c': ['a,"b"', "c"],
        'a"b, "c"': ['a"b', ' "c"'],
        '"a\\",""': ["a\\", ""],
        '"' + 'x""' * 20_000 + '"': ['x"' * 20_000],
        '"open,b': None,
        '"a"b,c': None,
        'a,"b""': None,
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_text_functions(spark, function):
    input_df = spark.createDataFrame(
        [(value,) for value in CASES[function]], "given string"
    )
    assert (
        dict(input_df.select("given", function(F.col("given"))).collect())
        == CASES[function]
    )


def test_array_literal_quotes_elements_only_when_required(spark):
    rows = [
        (["Y1:2000", "Y1:2001"],),
        (["a,b", 'c"', "d\\", "{", "e f", "Null", "", "nulls", "\u00a0"],),
        ([],),
    ]
    literals_df = spark.createDataFrame(rows, "labels array<string>").select(
        text.to_pg_array_literal("labels")
    )
    assert [row[0] for row in literals_df.collect()] == [
        "{Y1:2000,Y1:2001}",
        '{"a,b","c\\"","d\\\\","{","e f","Null","",nulls,\u00a0}',
        "{}",
    ]


def test_mean_of_equal_values_is_exact(spark):
    assert (
        spark.createDataFrame([(0.1,)] * 3, "value double")
        .agg(numbers.exact_mean("value"))
        .first()[0]
        == 0.1
    )
