"""Run one job from the command line.

    python -m furrow cash_board /data/farm_tables --show 20
    python -m furrow kpi_matrix /data/farm_tables --out /data/reports/kpi_matrix --param year=2027

``--out`` writes the result as Parquet into a new folder (it must not exist yet). ``--param`` passes job
parameters as name=value (integers and yyyy-mm-dd dates are converted).
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from furrow import jobs
from furrow.session import builder


def _value(text: str):
    try:
        return int(text)
    except ValueError:
        pass
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return text


def available() -> list[str]:
    return sorted(
        n for n, f in vars(jobs).items()
        if inspect.isfunction(f)
        and not n.startswith("_")
        and list(inspect.signature(f).parameters)[:2] == ["spark", "root"]
    )


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="python -m furrow", description="Run one furrow job over a folder of tables.")
    p.add_argument("job", choices=available())
    p.add_argument("root", help="folder holding one Parquet dataset per table")
    p.add_argument("--out", help="write the result as Parquet to this new folder")
    p.add_argument("--show", type=int, default=0, help="print this many rows")
    p.add_argument("--param", action="append", default=[], help="job parameter as name=value")
    args = p.parse_args(argv)
    params = dict(kv.split("=", 1) for kv in args.param)
    spark = builder("furrow-" + args.job).getOrCreate()
    df = getattr(jobs, args.job)(spark, args.root, **{k: _value(v) for k, v in params.items()})
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    if args.show:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
