"""Command line: run the refresh or one job against a folder of raw tables.

    python -m souk refresh SOURCE_DIR ROOT [--resume] [--csv]
    python -m souk run JOB SOURCE_DIR [--show N] [--out PATH]

``spark.checkpoint.dir`` must be set (for example with ``--conf`` of spark-submit, or
``--checkpoint-dir`` here) to a folder every executor can reach.
"""

from __future__ import annotations

import argparse
import inspect

from souk.plans import jobs, refresh
from souk.session import build_session
from souk.sources.tables import overwrite_table


def _job_names() -> list[str]:
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if fn.__module__ == jobs.__name__ and params[:2] == ["spark", "source_dir"] and not name.startswith("_"):
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="souk", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("--checkpoint-dir", help="shared folder for checkpoints and staged writes")
    sub = parser.add_subparsers(dest="command", required=True)
    r = sub.add_parser("refresh", help="rebuild and store every table")
    r.add_argument("source_dir")
    r.add_argument("root")
    r.add_argument("--resume", action="store_true", help="keep committed tables whose inputs did not change")
    r.add_argument("--csv", action="store_true", help="the raw tables are folders of header CSV files")
    q = sub.add_parser("run", help="run one job")
    q.add_argument("job", choices=_job_names())
    q.add_argument("source_dir")
    q.add_argument("--show", type=int, default=20)
    q.add_argument("--out", help="store the result as a Parquet table at this path")
    args = parser.parse_args(argv)

    conf = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else {}
    spark = build_session(conf=conf)
    if args.command == "refresh":
        refresh.full_refresh(spark, args.source_dir, args.root, resume=args.resume, csv=args.csv).show(50, truncate=False)
    else:
        result = getattr(jobs, args.job)(spark, args.source_dir)
        if args.out:
            overwrite_table(result, args.out)
        else:
            result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
