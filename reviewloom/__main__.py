"""Run one job from the command line: ``python -m reviewloom JOB DATA_DIR [--show N] [--out PATH]``."""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame

from reviewloom.plans import categories, curation, enrichment, ingest, latent, questions, text, themes, uploads
from reviewloom.session import local_session

MODULES = [ingest, curation, categories, questions, text, enrichment, latent, themes, uploads]


def jobs() -> dict:
    """Every public ``job(spark, data_dir) -> DataFrame`` of the plan modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            returns_frame = sig.return_annotation in ("DataFrame", DataFrame)
            if list(sig.parameters)[:2] == ["spark", "data_dir"] and returns_frame:
                found[name] = fn
    return found


def main() -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="reviewloom", description="Run one reviewloom job over a folder of Parquet tables.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("data_dir")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--out", help="write the result as Parquet here instead of printing it")
    parser.add_argument("--cores", type=int, default=8)
    args = parser.parse_args()
    spark = local_session(cores=args.cores, shuffle_partitions=args.cores)
    spark.sparkContext.setLogLevel("WARN")
    result = available[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=80)


if __name__ == "__main__":
    main()
