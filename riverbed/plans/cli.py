"""Run one named job from the command line (for spark-submit or a plain Python process).

    spark-submit riverbed/plans/cli.py top_categories --tables s3a://bucket/tables --show 50
    python -m riverbed.plans.cli fraud_transaction_types --tables /data/tables

The master and resources come from the submitting environment (spark-submit or
spark-defaults); store endpoints and credentials belong in its ``spark.hadoop.*``
settings. The web UI is kept off.
"""

from __future__ import annotations

import argparse
import inspect

from riverbed.plans import graph_jobs, landing_jobs, monitor_jobs, stream_jobs, text_jobs, topic_jobs
from riverbed.session import build_session

MODULES = (text_jobs, monitor_jobs, landing_jobs, topic_jobs, stream_jobs, graph_jobs)
# Functions of the plan modules that build inputs rather than results.
HELPERS = {"load_graph"}


def jobs() -> dict:
    """Every public job function of the plan modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters.values())
            runnable = ([p.name for p in params[:2]] == ["spark", "base_dir"]
                        and all(p.default is not inspect.Parameter.empty for p in params[2:]))
            if fn.__module__ == module.__name__ and not name.startswith("_") and name not in HELPERS and runnable:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(description="Run a riverbed job over a folder of tables.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("--tables", required=True, help="folder holding the <name>.parquet tables")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 prints nothing)")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    args = parser.parse_args(argv)
    spark = build_session()
    result = available[args.job](spark, args.tables)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
