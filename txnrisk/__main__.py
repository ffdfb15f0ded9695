"""Run one job over a folder of tables: ``python -m txnrisk JOB TABLES_DIR [--output DIR]``.

With ``--output`` the job's result is written there as Parquet; otherwise its rows are
printed. Jobs that write their own tables put them under ``--output`` too. Works the same
under ``spark-submit``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from txnrisk.plans import activity, feed, labels, models, profiles, report

MODULES = (profiles, feed, labels, activity, models, report)


def jobs() -> dict:
    """Every job of the plans modules that takes (spark, tables_dir)."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if (inspect.isfunction(fn) and fn.__module__ == module.__name__
                    and not name.startswith("_")
                    and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="txnrisk", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("tables_dir")
    parser.add_argument("--output", help="folder for the result and any tables the job writes")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"txnrisk-{args.job}").getOrCreate()
    fn = available[args.job]
    kwargs = {}
    if args.output and "output_dir" in inspect.signature(fn).parameters:
        kwargs["output_dir"] = f"{args.output}/tables"
    result = fn(spark, args.tables_dir, **kwargs)
    if args.output:
        result.write.mode("errorifexists").parquet(f"{args.output}/result")
    else:
        print("\t".join(result.columns))
        for row in result.toLocalIterator():
            print("\t".join("" if value is None else str(value) for value in row))


if __name__ == "__main__":
    main()
