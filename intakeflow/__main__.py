"""Run one intake job or report from the command line and store its result.

    spark-submit --py-files intakeflow.zip --conf spark.checkpoint.dir=<shared folder> \
        intakeflow/__main__.py <job> <tables_dir> <output_dir>

or, on one machine, ``python -m intakeflow <job> <tables_dir> <output_dir>``.

The result is written as Parquet to ``output_dir`` (which must not exist yet).
``python -m intakeflow --list`` prints the job names.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from intakeflow.plans import calls, intake, merges, nightly, people
from intakeflow.streaming import calls as call_streams
from intakeflow.streaming import intake as intake_streams
from intakeflow.streaming import lookup as account_streams
from intakeflow.streaming import overdue

MODULES = (intake, calls, merges, nightly, people, intake_streams, call_streams, account_streams, overdue)


def jobs() -> dict:
    """Every public (spark, tables_dir) job of the plan and streaming modules, by name."""
    found = {}
    for module in MODULES:
        for name in getattr(module, "__all__", None) or dir(module):
            fn = getattr(module, name)
            # Functions returning a streaming DataFrame (``*_stream``) are building blocks, not jobs.
            if name.startswith("_") or name.endswith("_stream"):
                continue
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__:
                code = getattr(fn, "__code__", None)
                if code is not None and code.co_varnames[:2] == ("spark", "tables_dir"):
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="intakeflow", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output_dir", nargs="?")
    parser.add_argument("--list", action="store_true", help="print the job names")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        print("\n".join(sorted(available)))
        return 0
    if not (args.job and args.tables_dir and args.output_dir) or args.job not in available:
        parser.print_usage(sys.stderr)
        return 2
    spark = SparkSession.builder.appName(f"intakeflow {args.job}").getOrCreate()
    available[args.job](spark, args.tables_dir).write.mode("error").parquet(args.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
