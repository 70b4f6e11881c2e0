"""Run one job from the command line.

    python -m pitchcast JOB FOLDER [--out PATH] [--show N] [--master URL]

``FOLDER`` holds the input tables; with ``--out`` the result is written there as
Parquet (overwriting), otherwise its first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame

from pitchcast.plans import (extraction, features, index_state, ingest, leaderboards, messages,
                             page_forecasts, season, serving, training)
from pitchcast.session import build_session
from pitchcast.streaming import features as stream_features
from pitchcast.streaming import ingest as stream_ingest
from pitchcast.streaming import lag as stream_lag

_MODULES = [extraction, features, index_state, ingest, leaderboards, messages, page_forecasts,
            season, serving, training, stream_features, stream_ingest, stream_lag]


def jobs() -> dict:
    """Public functions of the job modules taking ``(spark, folder)`` and
    returning a DataFrame."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn).parameters
            params = list(sig)
            rest_default = all(sig[p].default is not inspect.Parameter.empty for p in params[2:])
            returns = fn.__annotations__.get("return")
            if (params[:2] == ["spark", "folder"] and rest_default
                    and returns in ("DataFrame", DataFrame)):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="pitchcast", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("folder")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--master", help="Spark master, if the launcher does not set one")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    result = available[args.job](spark, args.folder)
    if result.isStreaming:
        parser.error(f"{args.job} returns an unstarted stream; run a streaming job instead")
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
