"""Command line: run the ingestion or any batch job.

    python -m writflow ingest --tables DIR --folder DIR [--gate 22 5] [--run-date yyyy-MM-dd]
    python -m writflow stream --topic T --brokers B --root DIR --checkpoint DIR
        (--store-table NAME | --bucketed-store DIR)
        --output-topic T --parse-error-topic T --fetch-error-topic T --write-error-topic T
        [--gate 22 5] [--trigger "1 minute"] [--max-records N] [--start-offsets 0:120,3:77 --partitions 12]
    python -m writflow job NAME --tables DIR --out DIR

On a cluster: spark-submit --py-files writflow.zip writflow/__main__.py <the same arguments>.
"""

from __future__ import annotations

import argparse
import importlib
import sys

from writflow.plans import archive, audits, backup, catch_up, dead_letters, envelopes, flow, ingest, requests, search, store
from writflow.session import build_session
from writflow.sources.tables import BucketedStore
from writflow.sources.topics import Destination, kafka_starting_offsets, read_requests
from writflow.streaming.ingest import IngestDestinations, start_ingest

# Batch jobs that take (spark, tables_dir) and return a DataFrame.
JOBS = {
    name: getattr(module, name)
    for module, names in [
        (requests, ["parse_requests", "gate_by_hour", "gate_release_counts", "gate_wait_stats", "court_daily_volume",
                    "top_courts", "duplicate_deliveries", "dedupe_requests", "late_arrivals", "request_field_profile",
                    "approx_distinct_locators_daily", "approx_top_locators"]),
        (flow, ["fetch_documents", "fetch_text", "encode_documents", "serialize_documents", "publish_fetchable_requests",
                "parse_errors", "fetch_errors", "write_errors", "archive_dirs", "archive_names", "message_outcomes",
                "routing_balance", "schema_mix", "fetch_error_rate_by_host", "unrequested_documents",
                "locator_near_misses", "oversize_envelopes", "archive_collisions", "locator_conflicts"]),
        (store, ["content_digests", "duplicate_content_groups", "text_decode_quality", "content_type_mix",
                 "content_size_quantiles"]),
        (archive, ["read_archive", "archive_inventory", "archive_catalog_upsert", "stale_archive_files",
                   "refresh_archive"]),
        (envelopes, ["decode_documents", "duplicate_publications", "validate_envelopes", "archive_envelopes",
                     "archive_reconcile", "archive_orphans", "upsert_published_documents"]),
        (dead_letters, ["route_dead_letters", "dead_letter_counts", "rearchive_write_errors", "replay_fetch_errors",
                        "fetch_retry_backlog"]),
        (audits, ["audit_store", "store_growth", "publish_latency", "shadow_run_diff"]),
        (catch_up, ["catch_up_output"]),
        (search, ["search_index"]),
        (backup, ["backup_archive"]),
    ]
    for name in names
}


def committed_offsets(text: str) -> dict[int, int]:
    """Offsets written as `partition:offset`, separated by commas."""
    return {int(partition): int(offset) for partition, offset in (item.split(":") for item in text.split(","))}


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run the chosen command and return the exit status."""
    parser = argparse.ArgumentParser(prog="writflow", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)

    p_ingest = sub.add_parser("ingest", help="ingest every request message of a tables folder once")
    p_ingest.add_argument("--tables", required=True)
    p_ingest.add_argument("--folder", required=True, help="outputs, archive and checkpoint go here")
    p_ingest.add_argument("--gate", nargs=2, type=int, metavar=("START", "STOP"))
    p_ingest.add_argument("--run-date")

    p_stream = sub.add_parser("stream", help="ingest a Kafka request topic continuously")
    for name in ["topic", "brokers", "root", "checkpoint", "output-topic", "parse-error-topic",
                 "fetch-error-topic", "write-error-topic"]:
        p_stream.add_argument(f"--{name}", required=True)
    store_choice = p_stream.add_mutually_exclusive_group(required=True)
    store_choice.add_argument("--store-table", help="a (locator, content) table in the catalog")
    store_choice.add_argument("--bucketed-store", help="a folder written by BucketedStore.write")
    store_choice.add_argument("--client", metavar="MODULE:FACTORY", help="makes a client of the document service")
    p_stream.add_argument("--max-records", type=int, default=100_000, help="most requests in one micro-batch")
    p_stream.add_argument("--start-offsets", type=committed_offsets, default={}, metavar="PARTITION:OFFSET,...",
                          help="take over here from another consumer group; only used for the first start on a checkpoint")
    p_stream.add_argument("--partitions", type=int, help="partitions of the topic; needed with --start-offsets")
    p_stream.add_argument("--time-zone", default="UTC", help="zone of the gate's hours and the archive dates")
    p_stream.add_argument("--gate", nargs=2, type=int, metavar=("START", "STOP"))
    p_stream.add_argument("--trigger", default="1 minute")

    p_job = sub.add_parser("job", help="run one batch job and save its result as Parquet")
    p_job.add_argument("name", choices=sorted(JOBS))
    p_job.add_argument("--tables", required=True)
    p_job.add_argument("--out", required=True)

    args = parser.parse_args(argv)
    if args.command == "stream" and args.start_offsets and not args.partitions:
        parser.error("--start-offsets needs --partitions")
    zone = {"spark.sql.session.timeZone": args.time_zone} if args.command == "stream" else {}
    spark = build_session(**zone)

    if args.command == "ingest":
        ingest.run_ingest(spark, args.tables, folder=args.folder, run_date=args.run_date,
                          gate=tuple(args.gate) if args.gate else None)
    elif args.command == "stream":
        kafka = {"kafka.bootstrap.servers": args.brokers}
        dests = IngestDestinations(
            output=Destination(args.output_topic, "kafka", kafka),
            parse_errors=Destination(args.parse_error_topic, "kafka", kafka),
            fetch_errors=Destination(args.fetch_error_topic, "kafka", kafka),
            write_errors=Destination(args.write_error_topic, "kafka", kafka),
        )
        start = {}
        if args.start_offsets:
            start = {"startingOffsets": kafka_starting_offsets(args.topic, args.start_offsets, args.partitions)}
        messages = read_requests(spark, args.topic, "kafka", options=kafka | start, max_records=args.max_records)
        store = client_factory = None
        if args.client:
            module, _, factory = args.client.partition(":")
            client_factory = getattr(importlib.import_module(module), factory)
        elif args.bucketed_store:
            store = BucketedStore.open(args.bucketed_store)
        else:
            store = spark.table(args.store_table)
        query = start_ingest(messages, root=args.root, destinations=dests, checkpoint=args.checkpoint,
                             store=store, client_factory=client_factory, gate=tuple(args.gate) if args.gate else None, trigger=args.trigger)
        query.awaitTermination()
    else:
        JOBS[args.name](spark, args.tables).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
