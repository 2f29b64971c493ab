"""Command-line runner: ``python -m staylens <job> <data_dir> ...`` or, on a cluster,
``spark-submit --py-files staylens.zip staylens/__main__.py <job> <data_dir> ...``.

Runs one job of ``staylens.jobs``, ``staylens.loads``, ``staylens.refresh`` or the streaming
modules against a folder of tables and either shows the result or publishes it to a table
store (atomically replaced) under ``--out``.
"""

from __future__ import annotations

import argparse
import inspect

from staylens import jobs, loads, refresh
from staylens.session import build_session
from staylens.sinks.publish import TableStore
from staylens.streaming import feed, pickup

MODULES = [jobs, loads, refresh, pickup, feed]


def all_jobs() -> dict:
    """Every runnable job (a function of ``spark, data_dir``) by name."""
    out = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", None) == module.__name__:
                if list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]:
                    out.setdefault(name, fn)
    return out


def find_job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(prog="staylens", description="Run one hotel revenue job.")
    ap.add_argument("job", help="job name, e.g. bob_report, refresh_all_reports, stream_booking_pickup; 'list' lists them")
    ap.add_argument("data_dir", nargs="?", help="folder holding room_nights.parquet, exchange_rates.parquet, ...")
    ap.add_argument("--as-of", dest="as_of", help="as-of date YYYY-MM-DD (jobs that take one)")
    ap.add_argument("--out", help="table-store folder to publish the result to (default: show it)")
    ap.add_argument("--master", help="Spark master, e.g. local[8] (default: from spark-submit)")
    args = ap.parse_args(argv)
    if args.job == "list":
        for name, fn in sorted(all_jobs().items()):
            doc = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name:38s} {doc}")
        return
    if not args.data_dir:
        ap.error("data_dir is required")

    spark = build_session(master=args.master)
    fn = find_job(args.job)
    kwargs = {"as_of": args.as_of} if args.as_of and "as_of" in inspect.signature(fn).parameters else {}
    result = fn(spark, args.data_dir, **kwargs)
    if args.out:
        pub = TableStore(spark, args.out).publish(args.job, result)
        print(f"published {pub.rows} rows to {args.out}/{args.job}/{pub.version}")
    else:
        result.show(50, truncate=False)


if __name__ == "__main__":
    main()
