"""Run jobs from the command line.

    python -m commitlens JOB TABLES_FOLDER OUT_FOLDER      write one job's result as Parquet
    python -m commitlens study TABLES_FOLDER OUT_FOLDER    run the whole study and write its files
    python -m commitlens import RAW_FOLDER TABLES_FOLDER [--earlier TABLES_FOLDER]
    python -m commitlens COMMAND ARGUMENTS...              write or merge a single output

JOB and COMMAND are among the names listed by ``--list``, commands with their arguments. ``study`` and the
commands that merge or add may run again into the same folder; others want a new one. Jobs that cut lineage need ``--checkpoints``, a folder that all
machines share, unless the session's ``spark.checkpoint.dir`` names one.
"""

from __future__ import annotations

import argparse
from inspect import signature

from commitlens.plans import (analytics, catalog, followup, history, imports, learning, mining, pattern_review, result_runs,
                              results, search, stored_history, streams, study, workload)
from commitlens.plans.outputs import COMMANDS
from commitlens.session import build_session
from commitlens.sources.tables import table_path

MODULES = (mining, analytics, history, catalog, search, results, streams, learning, followup, study, stored_history,
           pattern_review, workload, result_runs)


def jobs() -> dict:
    """Every public job function of the plan modules, by name."""
    found = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_") \
                    and fn.__code__.co_varnames[:fn.__code__.co_argcount - len(fn.__defaults__ or ())] == ("spark", "base"):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="commitlens", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("arguments", nargs="*")
    parser.add_argument("--master", default=None)
    parser.add_argument("--earlier", default=None)
    parser.add_argument("--checkpoints", default=None)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(jobs())))
        for name, command in sorted(COMMANDS.items()):
            print(name, *[a.upper() for a in signature(command).parameters if a != "spark"])
        return
    spark = build_session(args.master) if args.master else build_session()
    if args.checkpoints:
        spark.sparkContext.setCheckpointDir(args.checkpoints)
    if args.job in COMMANDS:
        COMMANDS[args.job](spark, *args.arguments)
        return
    source, out = args.arguments
    if args.job == "study":
        print(study.write_study(spark, source, out))
    elif args.job == "import":
        report = imports.import_raw_files(spark, source, out, args.earlier)
        report.write.parquet(table_path(out, "import_report"))
    else:
        jobs()[args.job](spark, source).write.parquet(out)


if __name__ == "__main__":
    main()
