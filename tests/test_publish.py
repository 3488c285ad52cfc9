"""Published folders when a rename fails or the run stops between two renames, and files of bounded size."""

import os

import pytest
from clickcredit.sources import publish as p


def ids(spark, path) -> list[int]:
    return [r[0] for r in spark.read.parquet(path).collect()]


@pytest.mark.parametrize("failing", [1, 2])
def test_the_old_table_stays_if_a_rename_fails(spark, tmp_path, monkeypatch, failing):
    target, calls = f"{tmp_path}/table", []
    p.publish(spark.range(1), target)

    def rename(spark, src, dst):
        calls.append(src)
        return len(calls) != failing and real(spark, src, dst)

    real = p.rename
    with monkeypatch.context() as patched:
        patched.setattr(p, "rename", rename)
        with pytest.raises(RuntimeError):
            p.publish(spark.range(5, 6), target)
    assert ids(spark, target) == [0]
    p.publish(spark.range(5, 6), target)
    assert ids(spark, target) == [5]


def test_reports_are_cut_into_files_of_bounded_size(spark, scratch_dir):
    p.write_csv_report(spark.range(25).coalesce(1), f"{scratch_dir}/report", rows_per_file=10)
    files = [f for f in os.listdir(f"{scratch_dir}/report") if f.endswith(".csv")]
    assert sorted(len(open(f"{scratch_dir}/report/{f}").readlines()) - 1 for f in files) == [5, 10, 10]
