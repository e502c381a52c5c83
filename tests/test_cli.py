"""Running a job from the command line."""

from __future__ import annotations

import pytest

from procurelens.__main__ import main, resolve


def test_cli_writes_the_job_result(spark, sf001, scratch_dir):
    main(["purchases.count_by_item_type", sf001, f"{scratch_dir}/out"])
    got = {r.item_type: r.n for r in spark.read.parquet(f"{scratch_dir}/out").collect()}
    assert got == {r.item_type: r.n for r in
                   spark.read.parquet(f"{sf001}/purchase_lines.parquet").groupBy("item_type").count()
                   .withColumnRenamed("count", "n").collect()}


def test_unknown_job_is_refused():
    with pytest.raises(SystemExit):
        resolve("nosuch.job")
