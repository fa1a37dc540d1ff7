"""Run one job from the command line.

    python -m tabletext JOB PATH... [--set NAME=VALUE] [--show N] [--output PATH]
    spark-submit tabletext/cli.py JOB PATH...

``--list`` prints the jobs and the paths that each one takes: the folder of the
input tables for most, input and output paths for those that work on files.
``--set`` gives a job's other parameters, such as ``--set statistic=mean``. The
result is shown and, with ``--output``, also written as Parquet.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys

from tabletext.plans import files, model, passengers, quality, words
from tabletext.session import build_session
from tabletext.streaming import passengers as stream_passengers
from tabletext.streaming import text as stream_text

MODULES = (passengers, quality, words, model, files, stream_text, stream_passengers)


def path_parameters(func) -> list[str]:
    """Names of a job's parameters after ``spark`` that have no default."""
    params = list(inspect.signature(func).parameters.values())
    return [p.name for p in params[1:] if p.default is p.empty]


def jobs() -> dict[str, object]:
    """Job functions by name: public functions that take ``spark`` and paths,
    and return a DataFrame."""
    found = {}
    for module in MODULES:
        for name, func in inspect.getmembers(module, inspect.isfunction):
            paths = path_parameters(func)
            if (func.__module__ == module.__name__ and not name.startswith("_")
                    and next(iter(inspect.signature(func).parameters), None) == "spark"
                    and paths and all(p == "data_dir" or p.endswith("_path") for p in paths)):
                found[name] = func
    return found


def _option(text: str) -> tuple[str, object]:
    """``NAME=VALUE``; numbers, ``true`` and ``false`` keep their type."""
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tabletext", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("paths", nargs="*", help="the job's paths, in the order that --list shows")
    parser.add_argument("--set", action="append", type=_option, default=[], metavar="NAME=VALUE",
                        help="another parameter of the job")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0: none)")
    parser.add_argument("--output", help="also write the result here as Parquet (a new path)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        print("\n".join(" ".join([name, *path_parameters(registry[name])]) for name in sorted(registry)))
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}")
    wanted = path_parameters(registry[args.job])
    if len(args.paths) != len(wanted):
        parser.error(f"{args.job} takes these paths: {' '.join(wanted)}")
    spark = build_session()
    result = registry[args.job](spark, *args.paths, **dict(args.set))
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
