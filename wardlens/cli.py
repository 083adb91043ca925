"""The command line: ``python -m wardlens <command>``. Every location is a path or URI that Spark can reach."""

import argparse
import logging
import os
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from wardlens.jobs import (
    comparison,
    gold,
    graph,
    incremental,
    ingest,
    notify,
    publishing,
    refresh,
    silver,
)
from wardlens.operators.questions import QUESTIONS, answer_question
from wardlens.operators.star import dim_admission
from wardlens.plans.catalog import QUERIES
from wardlens.rules import COHORT_SIZES
from wardlens.schemas import BRONZE_TABLES, ICUSTAYS, LABEVENTS, LAB_FEED
from wardlens.session import build_session
from wardlens.sources.bronze import Bronze
from wardlens.sources.delivery import check_headers, read_records
from wardlens.sources.scratch import materialize
from wardlens.sources.silver import Silver
from wardlens.sources.streams import read_parquet_stream, await_all
from wardlens.sources.tables import Layer, VersionedFolder
from wardlens.sources.webhook import webhook
from wardlens.streaming.alerts import AlertCountStream, AlertStream, EpisodeStream
from wardlens.streaming.labs import LabMergeStream, WindowMatchStream
from wardlens.streaming.screening import (
    CandidateStream,
    MissingLabStream,
    SepsisTotalStream,
)

WEBHOOK_ENV_VAR = "WARDLENS_WEBHOOK_URL"
_FEED_STREAMS = {
    "merge": LabMergeStream,
    "alert-counts": AlertCountStream,
    "episodes": EpisodeStream,
}
_SCREEN_STREAMS = {
    "sepsis-24h": SepsisTotalStream,
    "candidates": CandidateStream,
    "missing-labs": MissingLabStream,
}


def query(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Run a ready-made query, and show its first rows or write them all as Parquet."""
    result = QUERIES[args.name](spark, args.source)
    return result.write.parquet(args.output) if args.output else result


def check_delivery(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compare the headers of delivered CSV files with their tables, before loading them."""
    return check_headers(read_records(spark, args.folder)).orderBy(
        "status", "file_name"
    )


def load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Append new CSV files to the raw tables, quarantining bad records."""
    return ingest.load_delivery(
        spark, args.folder, args.bronze, multiline=not args.single_line
    )


def receipts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show what became of the delivered files, the damaged ones first."""
    return Bronze(spark, args.bronze).receipts().orderBy("status", "file_name")


def clean(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild and check the seven cleaned tables."""
    return silver.build_silver(spark, args.bronze, args.silver)


def screen(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the stay summary and the sepsis candidates."""
    gold.build_screening(spark, args.source, args.gold)


def build_star(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the four dimensions and the fact."""
    gold.build_star(spark, args.source, args.gold)


def refresh_all(spark: SparkSession, args: Namespace) -> None:
    """Load new CSV files, then rebuild and publish every cleaned and gold table."""
    refresh.refresh_all(
        spark,
        args.folder,
        args.warehouse,
        args.database,
        multiline=not args.single_line,
    )


def publish(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild the cleaned and gold tables, and publish them and the two dashboard views by name."""
    publishing.publish_warehouse(spark, args.bronze, args.warehouse, args.database)
    return publishing.published_figures(spark, args.database)


def refresh_alerts(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """The 15-minute job: rebuild the clean labs and the star schema, and post the latest alerts."""
    return refresh.refresh_and_alert(
        Bronze(spark, args.bronze).read("labevents"),
        args.silver,
        args.gold,
        args.outbox,
    )


def deliver(spark: SparkSession, args: Namespace) -> DataFrame:
    """Send undelivered alerts to the chat webhook whose URL is in WARDLENS_WEBHOOK_URL."""
    if not os.environ.get(WEBHOOK_ENV_VAR):
        raise SystemExit(f"{WEBHOOK_ENV_VAR} is not set")
    post = webhook(os.environ[WEBHOOK_ENV_VAR])
    sent = notify.deliver_outbox(
        spark,
        args.outbox,
        args.receipts,
        post,
        args.senders,
        resend_refused=args.resend,
    )
    return sent.groupBy("http_status").count()


def merge_labs(spark: SparkSession, args: Namespace) -> None:
    """Upsert Parquet files of labs or feed messages into the table of each lab's newest version."""
    incremental.merge_labs(
        spark.read.schema(LAB_FEED).parquet(args.labs), Layer(spark, args.root)
    )


def start_star(spark: SparkSession, args: Namespace) -> None:
    """Store a star schema of each lab's newest version, for update-star to keep current."""
    source = Silver(spark, args.bronze)
    incremental.start_star(
        source.cohort, source.bronze.read("labevents"), Layer(spark, args.gold)
    )


def update_star(spark: SparkSession, args: Namespace) -> None:
    """Apply Parquet files of feed messages to a star schema made by start-star."""
    incremental.update_star_schema(
        spark.read.schema(LAB_FEED).parquet(args.feed), Layer(spark, args.gold)
    )


def build_graph(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export the three CSV extracts and load the patient graph from them."""
    graph.export_extracts(spark, args.source, args.extracts)
    return graph.load_graph(spark, args.extracts, args.graph)


def store_graph(spark: SparkSession, args: Namespace) -> DataFrame:
    """Store the patient graph straight from the cleaned tables, without extracts."""
    return graph.store_graph(spark, args.source, args.graph)


def extend_graph(spark: SparkSession, args: Namespace) -> None:
    """Add the patients, stays and edges of a newer cohort to the stored graph."""
    graph.merge_cohort(Silver(spark, args.source).cohort, args.graph, args.load)


def compare(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ask the four cohort questions of the tables and of the stored graph, and write both answers as CSV."""
    on_tables = Silver(spark, args.source).evidence
    on_graph = graph.read_graph(spark, args.graph).evidence()
    return comparison.compare_cohorts(
        on_tables, on_graph, args.report, args.sizes
    ).orderBy("cohort_size", "question")


def ask(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Ask one cohort question of the stored tables or the stored graph, for the patient ids in a text file."""
    on_graph = args.side == "graph"
    evidence = (
        graph.read_graph(spark, args.root).evidence()
        if on_graph
        else Silver(spark, args.root).evidence
    )
    patients = spark.read.text(args.patients).selectExpr(
        "try_cast(value AS long) AS subject_id"
    )
    result = answer_question(evidence.of_patients(patients), args.question)
    return result.write.parquet(args.output) if args.output else result


def watch_files(spark: SparkSession, args: Namespace) -> None:
    """Stream arriving CSV files into one raw table."""
    await_all(
        [
            Bronze(spark, args.bronze).watch(
                args.folder, args.table, args.every, pattern=args.pattern
            )
        ]
    )


def watch_feed(spark: SparkSession, args: Namespace) -> None:
    """Stream the lab feed into the merged lab table, the hourly counts or the alert episodes."""
    job = _FEED_STREAMS[args.job](spark, args.root, args.every, args.state_partitions)
    await_all(job.start(read_parquet_stream(spark, args.feed, LAB_FEED)))


def watch_alerts(spark: SparkSession, args: Namespace) -> None:
    """Stream the lab feed into an outbox, posting each alert once."""
    admissions = materialize(
        dim_admission(Silver(spark, args.source).cohort), "admissions"
    )
    job = AlertStream(spark, args.root, args.every, args.state_partitions)
    await_all(job.start(read_parquet_stream(spark, args.feed, LAB_FEED), admissions))


def watch_labs(spark: SparkSession, args: Namespace) -> None:
    """Screen the known ICU stays as their labs arrive."""
    source = Silver(spark, args.source)
    job = _SCREEN_STREAMS[args.job](spark, args.root, args.every, args.state_partitions)
    await_all(
        job.start(
            read_parquet_stream(spark, args.labs, LABEVENTS),
            source.cohort,
            source.infections,
        )
    )


def watch_stays(spark: SparkSession, args: Namespace) -> None:
    """Match arriving labs to the first day of arriving stays."""
    streams = read_parquet_stream(spark, args.stays, ICUSTAYS), read_parquet_stream(
        spark, args.labs, LABEVENTS
    )
    await_all(WindowMatchStream(spark, args.root, args.every).start(*streams))


def superseded(spark: SparkSession, args: Namespace) -> None:
    """List the folders of stored tables that no reader needs any more, and that may be removed between runs."""
    for table in args.tables:
        for path in VersionedFolder(spark, table).superseded():
            print(path)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wardlens", description="Sepsis screening and ICU analytics on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, *locations: str, **choices: Sequence[str]
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        for name, values in choices.items():
            added.add_argument(
                name, choices=values, metavar=name, help="one of: %(choices)s"
            )
        for name in locations:
            added.add_argument(
                name,
                help=(
                    "a silver layer or a folder of raw tables"
                    if name == "source"
                    else None
                ),
            )
        return added

    for answering in (
        command(query, "source", name=list(QUERIES)),
        command(ask, "root", "patients", question=QUESTIONS, side=["table", "graph"]),
    ):
        answering.add_argument("--output", help="a new folder for the whole result")
    command(check_delivery, "folder")
    everything = command(refresh_all, "folder", "warehouse")
    for loading in (everything, command(load, "folder", "bronze")):
        loading.add_argument(
            "--single-line",
            action="store_true",
            help="no field holds a line break, so large plain files can be split",
        )
    for naming in (everything, command(publish, "bronze", "warehouse")):
        naming.add_argument(
            "--database",
            default="wardlens",
            help="where the tables and views get their names",
        )
    command(receipts, "bronze")
    command(clean, "bronze", "silver")
    command(screen, "source", "gold")
    command(build_star, "source", "gold")
    command(refresh_alerts, "bronze", "silver", "gold").add_argument(
        "--outbox", help="without it, nothing is posted"
    )
    delivering = command(deliver, "outbox", "receipts")
    delivering.add_argument(
        "--senders", type=int, default=4, help="parallel connections"
    )
    delivering.add_argument(
        "--resend",
        action="store_true",
        help="also send what the service has refused before",
    )
    command(merge_labs, "labs", "root")
    command(start_star, "bronze", "gold")
    command(update_star, "feed", "gold")
    command(build_graph, "source", "extracts", "graph")
    command(store_graph, "source", "graph")
    command(extend_graph, "source", "graph").add_argument(
        "load", type=int, help="the number to mark additions with"
    )
    command(compare, "source", "graph", "report").add_argument(
        "--sizes", type=int, nargs="+", default=COHORT_SIZES
    )
    files = command(watch_files, "folder", "bronze", table=list(BRONZE_TABLES))
    files.add_argument(
        "--pattern", help="a glob for files that are not named in the usual way"
    )
    stateful = [
        command(watch_feed, "feed", "root", job=list(_FEED_STREAMS)),
        command(watch_alerts, "feed", "source", "root"),
        command(watch_labs, "labs", "source", "root", job=list(_SCREEN_STREAMS)),
    ]
    for stream in stateful:
        stream.add_argument(
            "--state-partitions",
            type=int,
            help="fixed by the first start; default: shuffle width",
        )
    for stream in (files, *stateful, command(watch_stays, "stays", "labs", "root")):
        stream.add_argument(
            "--every",
            help='an interval such as "15 minutes"; without one, drain the input and stop',
        )
    command(superseded).add_argument(
        "tables", nargs="+", help="the folder of each table"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    report = args.run(SparkSession.getActiveSession() or build_session(), args)
    if report is not None:
        report.show(50, truncate=False)
