from datetime import datetime

import pytest

from starmart.jobs import gold, loads
from starmart.plans.refresh import refresh
from starmart.reports import sales
from starmart.sources import MissingTableError
from starmart.sources.archive import ExtractArchive
from tests.archives import write_archive
from tests.support import count_scanned_files, collect_sorted_rows

T1, T2, T3 = (datetime(2020, month, 1) for month in (1, 2, 3))


def test_as_of_excludes_later_extracts_and_rows(spark, tmp_path):
    archive_dir = write_archive(
        tmp_path,
        people=[
            {"personid": 1, "extracted_at": T2},
            {"personid": 2, "extracted_at": T3},
        ],
        invoices=[
            {"invoiceid": 1, "arrived_at": T2},
            {"invoiceid": 2, "arrived_at": T3},
        ],
    )
    archive = ExtractArchive(spark, archive_dir)
    assert archive.as_of(T1).read("people").isEmpty()
    assert collect_sorted_rows(archive.as_of(T2).read("people"), "personid") == [(1,)]
    assert collect_sorted_rows(archive.as_of(T2).read("invoices"), "invoiceid") == [
        (1,)
    ]
    assert collect_sorted_rows(archive.read("people"), "personid") == [(2,)]
    assert archive.as_of(T2).change_times("people") == [T2]
    assert archive.run_times("people") == [T2, T3]


def test_read_prunes_partitions_of_other_extracts(spark, frame, tmp_path):
    latest_time = datetime(2020, 3, 29, 2, 30, 0, 123456)
    people_df = frame(
        "personid bigint, extracted_at timestamp_ntz",
        (1, T1),
        (2, T2),
        (3, latest_time),
    )
    people_df.write.partitionBy("extracted_at").parquet(f"{tmp_path}/people.parquet")
    archive = ExtractArchive(spark, str(tmp_path))
    latest_df = archive.read("people")
    assert (archive.run_times("people"), collect_sorted_rows(latest_df)) == (
        [T1, T2, latest_time],
        [(3,)],
    )
    assert count_scanned_files(latest_df, "people") == 1


@pytest.mark.parametrize(
    "job",
    [gold.dim_customer_history, loads.bronze_incremental_load, sales.revenue_by_month],
)
def test_job_raises_on_missing_archive_directory(spark, tmp_path, job):
    with pytest.raises(MissingTableError, match="holds no"):
        job(spark, str(tmp_path / "mistyped"))


def test_refresh_raises_on_missing_archive_directory(spark, tmp_path, copy):
    with pytest.raises(MissingTableError, match="none of the tables"):
        refresh(
            ExtractArchive(spark, str(tmp_path / "mistyped")),
            copy,
            datetime(2030, 1, 1),
        )
