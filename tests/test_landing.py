import json
import os
from datetime import UTC, date, datetime
from decimal import Decimal

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from starmart.sources.landing import LandingFolder, read_landed_files
from tests.archives import EDGE_CASE_STRINGS
from tests.support import collect_sorted_rows, write_file

SIDECAR = json.dumps(
    [
        {"column_name": name, "data_type": "integer", "is_nullable": "YES"}
        for name in "AB"
    ]
)


@pytest.fixture
def landing(spark, tmp_path):
    return LandingFolder(spark, str(tmp_path))


@pytest.fixture(params=["part files", "single file"])
def drop_by_hand(request, tmp_path):
    """Return a function that writes raw ``items`` extract files, for each supported layout."""
    layouts = {
        "part files": ("items/v000001/items.csv", "items/v000001/_schema.json"),
        "single file": ("items.csv", "_schema/items.json"),
    }

    def write_extract(*contents):
        for name, content in zip(layouts[request.param], contents):
            write_file(tmp_path / name, content)

    return write_extract


def test_strings_round_trip_except_empty_becomes_null(frame, landing):
    line_breaks, special_strings = ["\r", "a\rb", "\r\n"], [
        "#hash",
        "\N{BYTE ORDER MARK}mark",
        "nul\0",
    ]
    texts = [
        *EDGE_CASE_STRINGS,
        *line_breaks,
        *special_strings,
        '"',
        "\\",
        '\\"',
        "null",
    ]
    notes_df = frame("first string, id int, last string", *zip(texts, range(99), texts))
    landing.write("notes", notes_df)
    expected = [
        (row_id, text or None, text or None) for row_id, text in enumerate(texts)
    ]
    assert collect_sorted_rows(landing.read("notes"), "id", "first", "last") == expected


def test_all_data_types_round_trip(frame, landing):
    df = frame(
        "a smallint, b int, c bigint, d decimal(10,2), e float, f double, g boolean, h binary, "
        "i date, j timestamp_ntz, k timestamp",
        (
            1,
            -2,
            2**62 + 1,
            Decimal("-0.05"),
            1.5,
            0.1 + 0.2,
            True,
            b"\x00\xff",
            date(1899, 12, 31),
        )
        + (
            datetime(2024, 2, 29, 1, 2, 3, 456789),
            datetime(2024, 1, 1, 0, 0, 0, 1, tzinfo=UTC),
        ),
        (None,) * 11,
    )
    landing.write("kinds", df)
    assert collect_sorted_rows(landing.read("kinds")) == collect_sorted_rows(df)


def test_single_column_null_row_is_preserved(frame, landing):
    landing.write("ids", frame("id int", [None], [1]))
    assert collect_sorted_rows(landing.read("ids")) == [(None,), (1,)]


def test_empty_extract_replaces_previous_version_and_has_header(
    frame, landing, tmp_path
):
    landing.write("items", frame("id int, name string", (1, "a")))
    landing.write("items", frame("id int, name string"))
    assert landing.read("items").isEmpty()
    assert [path.read_text() for path in tmp_path.glob("items/v000002/*.csv")] == [
        "id,name\n"
    ]


def test_reads_integers_formatted_as_floats(landing, drop_by_hand):
    drop_by_hand("A,B\n12.0,\n", SIDECAR)
    assert [row.asDict() for row in landing.read("items").collect()] == [
        {"a": 12, "b": None}
    ]


# Synthetic malformed input for this test.
@pytest.mark.parametrize("csv_text", ["A,B\n12.5,1\n", "B,A\n1,2\n", "A,B\n1\n"])
def test_read_fails_on_invalid_values_wrong_headers_or_missing_fields(
    landing, drop_by_hand, csv_text
):
    drop_by_hand(csv_text, SIDECAR)
    with pytest.raises(Exception, match="12.5|items.csv"):
        landing.read("items").collect()


def test_extract_without_schema_sidecar_is_treated_as_missing(landing, drop_by_hand):
    drop_by_hand("A,B\n1,2\n")
    assert not landing.has("items")


def test_single_file_layout_supports_crlf_line_endings(landing, tmp_path):
    write_file(tmp_path / "items.csv", "A,B\r\n1,2\r\n")
    write_file(tmp_path / "_schema/items.json", SIDECAR)
    assert collect_sorted_rows(landing.read("items")) == [(1, 2)]


def test_landed_files_are_matched_to_sidecars_in_same_folder(spark, tmp_path, settings):
    settings({"spark.sql.session.timeZone": "Asia/Tokyo"})
    write_file(tmp_path / "south/items.csv", "south items")
    assert collect_sorted_rows(
        read_landed_files(spark, f"{tmp_path}/*"), "schema_json"
    ) == [(None,)]
    for name in ("items.csv", "_schema/items.json", "_schema/lost.json"):
        write_file(tmp_path / "north" / name, name)
        os.utime(tmp_path / "north" / name, (0, 86_400 if "items.csv" in name else 0))
    files_df = read_landed_files(spark, f"{tmp_path}/*")
    assert collect_sorted_rows(
        files_df, "source_db", "table_name", "schema_json", "csv_text"
    ) == [
        ("north", "items", "_schema/items.json", "items.csv"),
        ("north", "lost", "_schema/lost.json", None),
        ("south", "items", None, "south items"),
    ]
    assert collect_sorted_rows(files_df, "landed_at")[:2] == [
        (datetime(1970, 1, 1),),
        (datetime(1970, 1, 2),),
    ]
    assert len(set(collect_sorted_rows(files_df, "file_id"))) == 3
