"""Run one job of the catalog from the command line.

    spark-submit --py-files workforce.zip workforce/__main__.py hr_costs /data/hr --output /data/marts/hr_costs

Without ``--output`` the first rows are printed. Locally, ``python -m workforce <job> <folder>``
does the same with PySpark's default session.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from workforce import catalog


def jobs() -> dict:
    """The catalog's jobs by name."""
    return {name: fn for name, fn in inspect.getmembers(catalog, inspect.isfunction)
            if not name.startswith("_") and fn.__module__ == catalog.__name__}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="workforce", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(jobs()))
    parser.add_argument("source_folder", help="folder holding <name>.parquet source tables")
    parser.add_argument("--output", help="write the result here as Parquet (replacing it)")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --output")
    args = parser.parse_args(argv)
    spark = (SparkSession.builder.appName(f"workforce-{args.job}")
             .config("spark.ui.enabled", "false").getOrCreate())
    result = jobs()[args.job](spark, args.source_folder)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
