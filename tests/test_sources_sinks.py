import glob
import os

import pytest

from tessera import jobs
from tessera.sources.text_lines import read_lines
from tests.conftest import data_dir


def _text(folder):
    return "".join(open(f).read() for f in sorted(glob.glob(os.path.join(folder, "part-*"))))


def test_listing_check_job_fails_on_missing_prices(spark, scratch):
    import pytest
    with pytest.raises(ValueError):
        jobs.JOBS["listing_price_check"](spark, data_dir(), scratch + "/check")
    stored = spark.read.parquet(scratch + "/check").first()
    assert stored.n_null_price > 0 and stored.passed is False


def test_admission_cli(spark, scratch):
    d = data_dir()
    jobs.main(["admission_predict_job", "--train", f"{d}/admission_train.parquet",
               "--test", f"{d}/admission_test.parquet", "--out", scratch + "/adm"])
    lines = _text(scratch + "/adm/predictions").splitlines()
    assert len(lines) == spark.read.parquet(f"{d}/admission_test.parquet").count()


@pytest.mark.parametrize("part_bytes", [7, 40, 1 << 20])
def test_line_numbers_do_not_depend_on_how_files_are_divided(spark, scratch, part_bytes):
    # Made-up price files for the test: blank lines, CRs, a long line, and ends with and without a line feed.
    texts = {"a": "1\n\n22\r\n" + "3" * 50 + "\n\nx\n", "b": "7\n8", "c": "", "d": "\n", "e": "".join(f"{i}\n" for i in range(300))}
    for name, text in texts.items():
        with open(f"{scratch}/{name}.txt", "w", newline="") as file:
            file.write(text)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(part_bytes))
    try:
        found = [(r.chunk[-5], r.line_no, r.line) for r in read_lines(spark, scratch).collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    expected = [(name, i + 1, line) for name, text in texts.items()
                for i, line in enumerate(text.removesuffix("\n").split("\n") if text else [])]
    assert sorted(found) == sorted(expected)
