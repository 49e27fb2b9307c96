"""Run one job over a folder of input tables and write its result.

    python -m leadforge --list
    python -m leadforge sites.lead_harvest --tables /data/in --out /data/out/harvest --format csv
    spark-submit --py-files leadforge.zip leadforge/__main__.py streaming.jobs.lead_stream_enrich ...

A job is a public function ``(spark, tables_folder) -> DataFrame`` of a module
under ``leadforge.plans`` (named ``module.function``) or of
``leadforge.streaming.jobs`` (named ``streaming.jobs.function``).  The result is
written by Spark's own writers: Parquet (default), JSON lines, or a headed CSV
folder in which list, map and record values are written as JSON text, since CSV
holds only flat text.  The output folder must not exist yet.

Iterative jobs (site walks, batch indexes) and streaming jobs keep their state
under ``spark.checkpoint.dir``; on a cluster set it to a shared folder.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadforge import plans
from leadforge.streaming import jobs as streaming_jobs

FORMATS = ("parquet", "json", "csv")


def _is_job(fn) -> bool:
    if not inspect.isfunction(fn) or fn.__name__.startswith("_"):
        return False
    sig = inspect.signature(fn)
    params = list(sig.parameters.values())
    return (
        [p.name for p in params[:2]] == ["spark", "root"]
        and all(p.default is not inspect.Parameter.empty for p in params[2:])
        and sig.return_annotation in ("DataFrame", DataFrame)
    )


def available_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job by name: ``module.function`` for plans, ``streaming.jobs.function`` for streams."""
    found: dict[str, Callable[[SparkSession, str], DataFrame]] = {}
    for info in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"{plans.__name__}.{info.name}")
        for name, fn in vars(module).items():
            if _is_job(fn) and fn.__module__ == module.__name__:
                found[f"{info.name}.{name}"] = fn
    for name, fn in vars(streaming_jobs).items():
        if _is_job(fn) and fn.__module__ == streaming_jobs.__name__ and not name.startswith("run_"):
            found[f"streaming.jobs.{name}"] = fn
    return found


def flat_for_csv(df: DataFrame) -> DataFrame:
    """Columns CSV cannot hold (lists, maps, records, binary) rendered as JSON or base64 text."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            cols.append(F.to_json(F.col(f.name)).alias(f.name))
        elif isinstance(f.dataType, T.BinaryType):
            cols.append(F.base64(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_result(df: DataFrame, out: str, fmt: str) -> None:
    """Write ``df`` to the new folder ``out`` in ``fmt``."""
    if fmt not in FORMATS:
        raise ValueError(f"format must be one of {', '.join(FORMATS)}")
    writer = (flat_for_csv(df) if fmt == "csv" else df).write.mode("errorifexists")
    if fmt == "csv":
        writer.option("header", "true").option("escape", '"').csv(out)
    elif fmt == "json":
        writer.json(out)
    else:
        writer.parquet(out)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="leadforge", description="Run one enrichment job on Spark.")
    parser.add_argument("job", nargs="?", help="job name, e.g. sites.lead_harvest (see --list)")
    parser.add_argument("--list", action="store_true", help="list the job names and exit")
    parser.add_argument("--tables", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--out", help="output folder (must not exist)")
    parser.add_argument("--format", default="parquet", choices=FORMATS)
    parser.add_argument("--checkpoint-dir", help="shared folder for checkpoints, when the session names none")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.list:
        for name, fn in sorted(jobs.items()):
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name}\t{doc[0] if doc else ''}")
        return 0
    if not args.job or not args.tables or not args.out:
        parser.error("a job, --tables and --out are required")
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see --list")

    spark = SparkSession.builder.appName(f"leadforge {args.job}").getOrCreate()
    named = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not named and args.checkpoint_dir:
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    write_result(jobs[args.job](spark, args.tables), args.out, args.format)
    return 0


if __name__ == "__main__":
    sys.exit(main())
