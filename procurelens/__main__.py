"""Run one job from the command line and store its result as Parquet.

    spark-submit --py-files procurelens.zip procurelens/__main__.py purchases.amount_stats_by_funding_source \
        /data/purchasing /results/stats
    python -m procurelens words.word_frequencies /data/texts /results/words --master "local[8]"

The job is named as ``module.function`` under ``procurelens.plans`` or ``procurelens.streaming``; it must be a
function of ``(spark, folder)``. The output folder must not exist yet.
"""

from __future__ import annotations

import argparse
import importlib

from procurelens.session import build_session

PACKAGES = ("procurelens.plans", "procurelens.streaming")


def resolve(job: str):
    module_name, _, function_name = job.rpartition(".")
    for package in PACKAGES:
        try:
            module = importlib.import_module(f"{package}.{module_name}")
        except ModuleNotFoundError:
            continue
        fn = getattr(module, function_name, None)
        if callable(fn):
            return fn
    raise SystemExit(f"no job {job!r} in {', '.join(PACKAGES)}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="procurelens", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="module.function, for example purchases.count_by_item_type")
    parser.add_argument("folder", help="folder holding the input tables")
    parser.add_argument("output", help="new folder for the result, written as Parquet")
    parser.add_argument("--master", default=None, help="Spark master when not started by spark-submit")
    args = parser.parse_args(argv)
    job = resolve(args.job)
    if args.master:
        spark = build_session(args.master)
    else:
        from pyspark.sql import SparkSession
        spark = SparkSession.builder.appName(f"procurelens {args.job}").getOrCreate()
    job(spark, args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
