"""Run one job by name: python -m trendloom JOB DATA_DIR [--out PATH] [--format parquet|csv|show].

The job's result is written to PATH, which must not exist yet (Parquet by
default), or shown. The
session comes from the environment (spark-submit settings or a local
master), with the package defaults applied.
"""

from __future__ import annotations

import argparse

from trendloom.plans import audience, events, keywords, loads, pos, posts, reviews, rollups, sentiment, tweets
from trendloom.session import build_session

MODULES = (posts, keywords, pos, sentiment, tweets, rollups, reviews, loads, audience, events)


def jobs() -> dict:
    """Every public job function of the plan modules, by name."""
    found = {}
    for mod in MODULES:
        for name in dir(mod):
            fn = getattr(mod, name)
            code = getattr(fn, "__code__", None)
            if (callable(fn) and not name.startswith("_") and code is not None
                    and fn.__module__ == mod.__name__
                    and code.co_varnames[:2] == ("spark", "data_dir")
                    and code.co_argcount - len(fn.__defaults__ or ()) == 2):
                found[name] = fn
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m trendloom", description=__doc__)
    parser.add_argument("job", choices=sorted(jobs()))
    parser.add_argument("data_dir")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "show"])
    args = parser.parse_args(argv)
    spark = build_session()
    result = jobs()[args.job](spark, args.data_dir)
    if args.format == "show" or not args.out:
        result.show(50, truncate=80)
    elif args.format == "csv":
        result.write.mode("errorifexists").option("header", True).csv(args.out)
    else:
        result.write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()
