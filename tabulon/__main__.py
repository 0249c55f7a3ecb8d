"""Command line: run a report or job over a folder of Parquet tables.

    python -m tabulon list
    python -m tabulon run budget_variance_pct /data/warehouse month=2025-11
    python -m tabulon run ledger_month_close /data/warehouse month=2025-11 out_dir=/shared/close
    python -m tabulon run reorder_list /data/warehouse --out /shared/reports/reorder

``run`` shows the first rows, or writes the result as Parquet with ``--out`` (the folder must not
exist yet). Parameters are ``name=value`` pairs passed to the job; numbers are converted.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tabulon.jobs import finance, ledger_load, org, planning, restaurant, retail, sales, warehouse
from tabulon.session import build_session
from tabulon.streaming import ledger as ledger_stream


def _jobs() -> dict:
    found = {}
    for module in (finance, ledger_load, org, planning, restaurant, retail, sales, warehouse):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") \
                    and params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    found["ledger_stream_control_totals"] = ledger_stream.ledger_stream_control_totals
    found["csv_locale_load"] = warehouse.csv_locale_load
    found["till_export_import"] = warehouse.till_export_import
    return found


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tabulon", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the reports and jobs")
    run = sub.add_parser("run", help="run one report or job")
    run.add_argument("name")
    run.add_argument("path", help="folder of tables (landing or export folder for streams/CSV)")
    run.add_argument("params", nargs="*", help="name=value")
    run.add_argument("--out", help="write the result here as Parquet instead of showing it")
    run.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)
    jobs = _jobs()
    if args.command == "list":
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().split("\n")[0]
            print(f"{name:32s} {doc}")
        return 0
    spark = build_session(f"tabulon {args.name}")
    kwargs = dict(p.split("=", 1) for p in args.params)
    result = jobs[args.name](spark, args.path, **{k: _value(v) for k, v in kwargs.items()})
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
