"""Command line for the bulletin ingest.

    python -m typedocs ingest --text-dir IN/text --json-dir IN/json \\
        --output OUT/bulletins --checkpoint OUT/checkpoints/bulletins [--console] [--once]

On a cluster, submit this file with ``spark-submit`` and ship the package
with ``--py-files``.

``ingest`` runs the live stream on a 5-second trigger (``--once`` takes every
file present and stops, a backfill the live stream can continue).
``quarantine`` runs the quarantine query for JSON files that fail the schema.
Paths may be any Hadoop file-system URIs; object-store credentials come from
the Hadoop configuration and its provider chain, never from arguments.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from typedocs.plans import ingest
from typedocs.streaming.sinks import LIVE_INTERVAL


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="typedocs", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("ingest", help="text and JSON folders into the bulletin table")
    run.add_argument("--text-dir", required=True)
    run.add_argument("--json-dir", required=True)
    run.add_argument("--output", required=True)
    run.add_argument("--checkpoint", required=True)
    run.add_argument("--console", action="store_true", help="also print each micro-batch")
    run.add_argument("--console-checkpoint")
    run.add_argument("--trigger", default=LIVE_INTERVAL)
    run.add_argument("--once", action="store_true", help="take every file present, then stop")
    run.add_argument("--drop-corrupt", action="store_true", help="leave out records of bad JSON files")
    run.add_argument("--strict", action="store_true", help="stop on a matched date that is not a real date")
    run.add_argument("--max-files-per-trigger")
    quarantine = sub.add_parser("quarantine", help="raw text of JSON files that fail the schema")
    quarantine.add_argument("--json-dir", required=True)
    quarantine.add_argument("--output", required=True)
    quarantine.add_argument("--checkpoint", required=True)
    quarantine.add_argument("--once", action="store_true")
    return parser


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"typedocs-{args.command}").getOrCreate()
    if args.command == "ingest":
        options = {}
        if args.max_files_per_trigger:
            options["maxFilesPerTrigger"] = args.max_files_per_trigger
        run = ingest.start_ingest(
            spark, args.text_dir, args.json_dir, args.output, args.checkpoint,
            console=args.console, console_checkpoint=args.console_checkpoint,
            trigger=args.trigger, available_now=args.once, keep_corrupt=not args.drop_corrupt,
            on_error="fail" if args.strict else "null",
            **options,
        )
        if args.once:
            run.wait()
        else:
            run.watch()
    else:
        ingest.start_quarantine(
            spark, args.json_dir, args.output, args.checkpoint, available_now=args.once
        ).awaitTermination()


if __name__ == "__main__":
    main()
