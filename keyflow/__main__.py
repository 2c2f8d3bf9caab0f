"""Run one keyflow job from the command line.

    python -m keyflow word_count /data/exports --show 20
    python -m keyflow preference_counts /data/exports --out /data/out/preferences
    python -m keyflow word_count_stream /data/exports --work /data/jobs/words

The session takes its master and settings from the usual Spark configuration
(``spark-defaults.conf``, ``PYSPARK_SUBMIT_ARGS``).

The job reads the exported tables in DATA_DIR; with ``--out`` its result is also
written as Parquet to that folder, which must not exist yet.  Jobs that write their own outputs put them below
``spark.checkpoint.dir`` (or the warehouse when unset).
"""

from __future__ import annotations

import argparse
import inspect

from keyflow import plans, streaming
from keyflow.session import build_session
from keyflow.streaming.run import TRIGGER_CONF


def jobs() -> dict:
    """Every job taking (spark, data_dir, ...), by name."""
    found = {}
    for module in (plans.words, plans.preferences, plans.keyed, plans.payments, plans.accounts, plans.feed,
                   plans.topics, streaming):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if not name.startswith("_") and params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="keyflow", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("data_dir")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--work", help="the job's own folder; a stream started again with it resumes")
    parser.add_argument("--files-per-batch", type=int, help="most files in one micro-batch of a stream")
    parser.add_argument("--every", metavar="INTERVAL",
                        help="keep a stream running until it is stopped, looking for new records this often ('1 minute')")
    args = parser.parse_args(argv)

    options = {"out_dir": args.work, "max_files_per_trigger": args.files_per_batch}
    options = {k: v for k, v in options.items() if v is not None}
    if unknown := options.keys() - inspect.signature(available[args.job]).parameters.keys():
        parser.error(f"{args.job} takes no {', '.join(sorted(unknown))}")
    spark = build_session(conf={TRIGGER_CONF: args.every} if args.every else None)
    result = available[args.job](spark, args.data_dir, **options)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        print(f"{args.job}: {result.count()} rows")


if __name__ == "__main__":
    main()
