"""Run one job from the command line and show or save its result.

    python -m costlane corridors.top_corridors /data/marketplace
    python -m costlane policy.shipping_policy_impact /data/marketplace --out /data/out/policy

The first argument names a job as ``<module>.<function>`` under
``costlane.plans`` (or ``costlane.streaming``); the job reads the raw tables
under the data folder. With ``--out`` the result is written as Parquet to a
new folder, otherwise the first rows are printed.
"""

from __future__ import annotations

import argparse
import importlib

from costlane.session import build_session


def resolve(name: str):
    module, _, function = name.rpartition(".")
    for package in ("costlane.plans", "costlane.streaming"):
        try:
            return getattr(importlib.import_module(f"{package}.{module}"), function)
        except (ImportError, AttributeError):
            continue
    raise SystemExit(f"no job named {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m costlane", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="<module>.<function>, e.g. corridors.top_corridors")
    parser.add_argument("data_dir", help="folder with one Parquet file or folder per raw table")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --out")
    args = parser.parse_args(argv)
    job = resolve(args.job)
    spark = build_session(f"costlane {args.job}")
    result = job(spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
