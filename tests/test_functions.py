import hashlib
import random
import sys
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from starmart.functions.dates import date_key, date_literal, time_literal
from starmart.functions.formats import format_decimal, format_integer, format_money
from starmart.functions.numbers import (
    mean_to_cents,
    money_sum,
    money_sum_or_zero,
    percent,
)
from starmart.functions.text import WHITESPACE_CHARS, clean_text, row_hash
from tests.archives import EDGE_CASE_STRINGS
from tests.support import collect_sorted_rows


def test_whitespace_chars_match_python_isspace():
    assert set(WHITESPACE_CHARS) == set(
        filter(str.isspace, map(chr, range(sys.maxunicode)))
    )


def test_clean_text_strips_only_leading_and_trailing_whitespace(frame):
    texts = EDGE_CASE_STRINGS + [
        f"{space}a {space} b{space}" for space in WHITESPACE_CHARS
    ]
    df = frame("text string", *zip(texts))
    cleaned_df = df.select("text", clean_text("text"), clean_text(clean_text("text")))
    for text, cleaned_once, cleaned_twice in cleaned_df.collect():
        assert cleaned_once == cleaned_twice == ((text or "").strip() or None)


def test_row_hash_preserves_null_position(frame):
    df = frame("a string, b string, c int", ("é", None, 7))
    hashes = df.select(
        row_hash("a", "b", "c"), row_hash("a", "b", "c", null_text="?")
    ).first()
    assert list(hashes) == [
        hashlib.md5(text.encode()).hexdigest() for text in ("é||7", "é|?|7")
    ]


def test_format_money_abbreviates_by_magnitude(frame):
    expected = {
        1234567.0: "$1.23M",
        999999.0: "$1,000.0K",
        -1500.0: "$-1.5K",
        999.5: "$1,000",
        2.5: "$2",
        -0.4: "$-0",
        None: "—",
    }
    amounts_df = frame("amount double", *zip(expected))
    assert (
        dict(amounts_df.select("amount", format_money("amount")).collect()) == expected
    )


def test_number_formats_match_python_on_ties_and_negative_zero(frame):
    rng = random.Random(0)
    cents = [
        *range(-300, 300),
        *(rng.randrange(-(10**12), 10**12) * 5 for _ in range(3000)),
    ]
    numbers_df = frame(
        "number decimal(20,2)", *[[Decimal(value) / 100] for value in cents]
    )
    formatted_df = numbers_df.select(
        "number", format_decimal("number"), format_integer("number")
    )
    for number, decimal_text, integer_text in formatted_df.collect():
        assert (decimal_text, integer_text) == (
            f"{float(number):,.1f}",
            f"{int(number):,}",
        )


def test_mean_to_cents_rounds_half_away_from_zero(frame):
    values = [
        (1, "1.00"),
        (1, "1.01"),
        (2, "-1.00"),
        (2, "-1.01"),
        (2, None),
        (3, None),
    ]
    df = frame(
        "id int, value decimal(10,2)", *[(i, v and Decimal(v)) for i, v in values]
    )
    mean_col = mean_to_cents(F.sum("value"), F.count("value"))
    totals_df = df.groupBy("id").agg(
        mean_col, money_sum("value"), money_sum_or_zero("value")
    )
    assert collect_sorted_rows(totals_df) == [
        (1, Decimal("1.01"), Decimal("2.01"), Decimal("2.01")),
        (2, Decimal("-1.01"), Decimal("-2.01"), Decimal("-2.01")),
        (3, None, None, 0),
    ]


def test_percent_is_null_for_zero_denominator(spark):
    percentages_df = spark.range(1).select(
        percent(F.lit(1), F.lit(8)), percent(F.lit(1), F.lit(0))
    )
    assert tuple(percentages_df.first()) == (12.5, None)


def test_literals_ignore_session_time_zone(spark, settings):
    settings({"spark.sql.session.timeZone": "Europe/Berlin"})
    dst_gap_timestamp = datetime(2023, 3, 26, 2, 30, 0, 5)
    literals = [
        time_literal(dst_gap_timestamp),
        date_key(date_literal(date(1900, 1, 1))),
    ]
    assert tuple(spark.range(1).select(*literals).first()) == (
        dst_gap_timestamp,
        19000101,
    )


def test_money_sum_is_exact_beyond_double_precision(frame):
    amounts = [
        Decimal("40000000000000000.01"),
        Decimal("40000000000000000.02"),
        Decimal("-0.04"),
    ]
    df = frame("value decimal(20,2)", *zip(amounts))
    assert collect_sorted_rows(df.agg(money_sum("value"))) == [(sum(amounts),)]
