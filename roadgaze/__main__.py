"""Run one job from the command line and print or save its result.

    python -m roadgaze naive_bayes_job /data/tables --checkpoint-dir hdfs:///shared/ck
    python -m roadgaze accuracy_report /data/tables --out /data/reports/accuracy

Without ``--out`` the first rows are printed; with it the result is written as Parquet.
"""

from __future__ import annotations

import argparse
import inspect

from roadgaze.plans import embeddings, models, naive_bayes, photo_models, photos, predictions, records
from roadgaze.session import build_session
from roadgaze.streaming import queries as streams

JOBS = {
    fn.__name__: fn
    for module in (predictions, embeddings, records, naive_bayes, models, photos, photo_models, streams)
    for fn in vars(module).values()
    if callable(fn) and getattr(fn, "__module__", "") == module.__name__
    and not fn.__name__.startswith("_") and fn.__name__ not in ("photos", "photo_files", "record_lines")
    and fn.__code__.co_varnames[:2] == ("spark", "tables_dir")
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="roadgaze", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables_dir")
    parser.add_argument("--master", default=None, help="Spark master; omit inside spark-submit")
    parser.add_argument("--checkpoint-dir", default=None, help="shared folder for checkpoints and outputs")
    parser.add_argument("--out", default=None, help="write the result here as Parquet")
    parser.add_argument("--run-dir", default=None, help="run folder of a streaming job; name an earlier one to resume it")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    spark = build_session(args.master or "local[*]") if args.master else build_session_from_submit()
    if args.checkpoint_dir:
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    job = JOBS[args.job]
    if args.run_dir and "run_dir" not in inspect.signature(job).parameters:
        parser.error(f"{args.job} takes no run folder")
    result = job(spark, args.tables_dir, **({"run_dir": args.run_dir} if args.run_dir else {}))
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=80)


def build_session_from_submit():
    from pyspark.sql import SparkSession

    return SparkSession.builder.getOrCreate()


if __name__ == "__main__":
    main()
