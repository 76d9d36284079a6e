"""Test column expressions against hand-computed results. The malformed text and JSON inputs are synthetic."""

import json
import random
from datetime import date

import pyarrow as pa
from pyspark.sql import functions as F

from reeltally.functions.measures import array_median
from reeltally.functions.parsing import (
    parse_legacy_duration_seconds,
    parse_counter,
    parse_duration_seconds,
    parse_json_object,
    published_date,
)
from reeltally.functions.text import clean_length, clean_text
from reeltally.functions.words import (
    cloud_words,
    normalize_text,
    pieces,
    singular,
    terms,
)


def apply_column_function(spark, column_fn, inputs):
    df = spark.createDataFrame(pa.table({"value": list(inputs)}))
    return [result for (result,) in df.select(column_fn(F.col("value"))).collect()]


def check(spark, column_fn, expected):
    assert (
        dict(zip(expected, apply_column_function(spark, column_fn, expected)))
        == expected
    )


TEXT_CLEANING_CASES = {
    "Canción 😀 NUEVA": "Cancion  NUEVA",
    "año pingüino È e\u0301": "año pingüino È e\u0301",
    "日本語 ok ⏰⌚": " ok ⏰",
    "ver https://a.example/x\nfin": "ver LINK fin",
    "awwww!": "aLINK",
    "http www": "http www",
    "HTTP://A.EXAMPLE": "HTTP://A.EXAMPLE",
    "http://a\xa0b": "LINK\xa0b",
    "http://a\x1fb": "LINK",
    "ht😀tp://a": "LINK",
    "a\r\nb\tc": "a\r b\tc",
    "": "",
}


def test_clean_text(spark):
    check(spark, clean_text, TEXT_CLEANING_CASES | {None: None})


def test_clean_length_matches_cleaned_text_length(spark):
    check(
        spark,
        clean_length,
        {raw: len(cleaned) for raw, cleaned in TEXT_CLEANING_CASES.items()},
    )


def test_duration_parsing(spark):
    valid_cases = {
        "PT1H2M3S": [3723, 3723],
        "PT1H5S": [3605, 3605],
        "PT23H59M59S": [86399, 86399],
        "P1DT2H": [93600, 0],
        "PT25H": [90000, 0],
        "PT90S": [90, 0],
        "P999999999W": [604_799_999_395_200, 0],
    }
    malformed = ["", "junk", "pt1s", "PT1S\n", "PT1.5S", "PT1234567890S", "PT1S1M"]
    zero_cases = dict.fromkeys(["P0D", "PT", None, *malformed], [0, 0])
    check(
        spark,
        lambda text: F.array(
            parse_duration_seconds(text), parse_legacy_duration_seconds(text)
        ),
        valid_cases | zero_cases,
    )


def test_parse_counter_does_not_apply_default_to_malformed_values(spark):
    malformed = dict.fromkeys(["", "-1", "+1", "1.0", " 1", "1\n", "٣", "9" * 19])
    check(
        spark,
        lambda text: parse_counter(text, if_absent=0),
        {"007": 7, "9" * 18: 10**18 - 1, None: 0} | malformed,
    )


def test_published_date_ignores_time_zones(spark):
    valid_cases = {
        "2022-12-31T23:59:59-11:00": date(2022, 12, 31),
        "2020-02-29": date(2020, 2, 29),
    }
    invalid_dates = ["2023-02-29T00:00:00Z", "2023-1-2", "2023", "0000-01-01", None]
    check(spark, published_date, valid_cases | dict.fromkeys(invalid_dates))


def test_parse_json_object_matches_strict_parser(spark):
    def is_json_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    valid_json = '{"items": [{"id": "a\\"b", "n": [1, 2.5, {"x": null}]}, {"id": true}], "more": {"y": "z"}}'
    rng = random.Random(0)
    texts = [valid_json[:i] for i in range(len(valid_json) + 1)] + [
        valid_json[i:] for i in range(len(valid_json))
    ]
    for _ in range(3000):
        pos = rng.randrange(len(valid_json) + 1)
        texts.append(
            valid_json[:pos]
            + rng.choice(["", *"{}[],:\"'x1 \n\\"])
            + valid_json[pos + rng.randrange(3) :]
        )
    parsed = apply_column_function(
        spark,
        lambda text: parse_json_object(
            text, "struct<items:array<struct<id:string>>>"
        ).isNotNull(),
        texts,
    )
    assert [
        text
        for text, accepted in zip(texts, parsed)
        if accepted != is_json_object(text)
    ] == []


def test_word_normalization_and_tokenization(spark):
    check(spark, normalize_text, {"El LINK de LinkedIn": "el URL de URLedin"})
    check(spark, pieces, {" mas\xa0de,\tla ": ["mas", "de,", "la"], "": []})
    check(spark, terms, {"año_1 y x² cafe\u0301s": ["año_1", "x²", "cafe"]})
    check(
        spark,
        cloud_words,
        {"'tis o'clock, a '' dogs'": ["tis", "o'clock", "a", "dogs'"]},
    )
    check(spark, singular, {"gatos": "gato", "boss": "boss", "gato": "gato"})


def test_array_median(spark):
    assert apply_column_function(
        spark, array_median, [[3, 1, 2], [4, 1, 3, 2], [-7], []]
    ) == [2.0, 2.5, -7.0, None]
