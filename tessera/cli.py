"""Run one job over a folder of Parquet tables and write its result as text lines.

Usage::

    python -m tessera.cli MODULE.FUNCTION DATA_DIR OUT [--key COLUMN]

``MODULE.FUNCTION`` names a ``run_*`` entry point in ``tessera.plans``, e.g.
``sensors.run_sensor_critical_ranking``. Entry points with their own output
format (``key<TAB>value`` lines) write it themselves; for the others the
result is written as comma-joined lines, or as ``key<TAB>values`` lines when
``--key`` is given. The output folder must not exist yet.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tessera.session import apply_recommended_conf, size_shuffle_partitions
from tessera.sources.text import write_key_value, write_lines


def resolve(spec: str):
    module_name, _, function_name = spec.rpartition(".")
    if not module_name or not function_name.startswith("run_"):
        raise ValueError(f"expected MODULE.run_NAME, got {spec!r}")
    module = importlib.import_module(f"tessera.plans.{module_name}")
    return getattr(module, function_name)


def main(argv: Sequence[str]) -> int:
    parser = argparse.ArgumentParser(prog="python -m tessera.cli")
    parser.add_argument("job", help="MODULE.run_NAME inside tessera.plans")
    parser.add_argument("data_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("out", help="output folder (must not exist)")
    parser.add_argument("--key", help="write key<TAB>values lines keyed by this column")
    args = parser.parse_args(argv)

    run = resolve(args.job)
    spark = SparkSession.builder.getOrCreate()
    apply_recommended_conf(spark)
    size_shuffle_partitions(spark, [args.data_dir])
    if "out" in inspect.signature(run).parameters and args.key is None:
        run(spark, args.data_dir, out=args.out)
        return 0
    result = run(spark, args.data_dir)
    if args.key:
        values = [c for c in result.columns if c != args.key]
        write_key_value(result, args.out, args.key, values)
    else:
        write_lines(result, args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
