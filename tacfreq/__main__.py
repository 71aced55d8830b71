"""Run the batch enrichment on a store laid out as files.

    python -m tacfreq --stage /data/stage --history /data/anon \
        --dates /data/dates --output /data/anon_out [--mode incremental] [--sink replace]

Reads ``<stage>.<type>/``, ``<history>/call_event_detail=<type>/call_event_date=<date>/``
and ``<dates>.<type>``, and writes Parquet partitioned by type and date.
The session comes from the environment (``spark-submit`` settings).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tacfreq.plans.batch import OVERWRITE, REPLACE, enrich_batch_files
from tacfreq.plans.enrich import MODES, INCREMENTAL


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tacfreq", description=__doc__.splitlines()[0])
    parser.add_argument("--stage", required=True, help="prefix of the per-type stage folders")
    parser.add_argument("--history", required=True, help="root of the enriched earlier records")
    parser.add_argument("--dates", required=True, help="prefix of the per-type manifests")
    parser.add_argument("--output", required=True, help="output root; may not overlap an input")
    parser.add_argument("--mode", choices=MODES, default=INCREMENTAL)
    parser.add_argument("--sink", choices=(REPLACE, OVERWRITE), default=REPLACE)
    parser.add_argument("--tolerant", action="store_true", help="skip unreadable input files")
    parser.add_argument("--record-only", action="store_true", help="write only the record columns and the frequency")
    parser.add_argument("--every-cell", action="store_true", help="all cells of a manifest line name dates, not the first alone")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("tacfreq-enrichment").getOrCreate()
    run = enrich_batch_files(
        spark, args.stage, args.history, args.dates, args.output,
        mode=args.mode, sink=args.sink, tolerant=args.tolerant, record_only=args.record_only,
        every_cell=args.every_cell,
    )
    run.plan.show(truncate=False)


if __name__ == "__main__":
    main()
