"""Import journals and order sheets in bulk, and report on them."""

import inspect
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Sequence
from dataclasses import fields

from pyspark.sql import DataFrame

from batchbook.jobs import get_all_jobs
from batchbook.model import ImportOptions
from batchbook.plans.batches.dispatch import Dispatcher, dispatch, named_batches
from batchbook.session import build_session
from batchbook.sources.attachments import find_attachments
from batchbook.sources.books import open_snapshot
from batchbook.sources.tables import SCHEMAS, Tables
from batchbook.streaming.imports import follow_jobs
from batchbook.streaming.pairing import follow_jobs_and_files


def _build_import_options(args: Namespace) -> ImportOptions:
    return ImportOptions(
        *[getattr(args, field.name) for field in fields(ImportOptions)]
    )


def _import_command(args: Namespace) -> None:
    tables = Tables(build_session(), args.data_dir)
    uploads = find_attachments(tables, args.attachments)
    selected_batches = (
        named_batches(tables.spark, args.batches) if args.batches else None
    )
    dispatcher = Dispatcher(
        tables,
        uploads,
        _build_import_options(args),
        args.uploads_only,
        selected_batches,
    )
    outcomes = dispatch(dispatcher, args.output_dir)
    outcomes.groupBy("import_type", "outcome").count().orderBy(
        "import_type", "outcome"
    ).show()


def _watch_command(args: Namespace) -> None:
    spark = build_session()
    import_args = (args.output_dir, args.data_dir, _build_import_options(args))
    jobs = spark.readStream.schema(SCHEMAS["import_batches"]).parquet(args.inbox)
    if args.files_inbox and args.attachments:
        raise SystemExit(
            "attachments come either from --files-inbox or from --attachments"
        )
    if args.files_inbox:
        files = spark.readStream.schema(SCHEMAS["import_files"]).parquet(
            args.files_inbox
        )
        writer = follow_jobs_and_files(jobs, files, *import_args)
    else:
        writer = follow_jobs(jobs, *import_args, args.attachments)
    trigger = {"availableNow": True} if args.once else {"processingTime": args.every}
    writer.trigger(**trigger).start().awaitTermination()


def _run_command(args: Namespace) -> None:
    job = get_all_jobs()[args.job]
    optional_args = {
        "output_dir": args.output_dir,
        "options": _build_import_options(args),
    }
    accepted = inspect.signature(job).parameters.keys() & optional_args
    _save_or_show(
        job(
            build_session(),
            args.data_dir,
            **{name: optional_args[name] for name in accepted},
        ),
        args,
    )


def _read(args: Namespace) -> None:
    snapshot = open_snapshot(build_session(), args.output_dir)
    if args.table not in snapshot:
        raise SystemExit(
            f"the published tables are: {', '.join(snapshot.table_names) or 'none'}"
        )
    _save_or_show(snapshot.read(args.table), args)


def _save_or_show(df: DataFrame, args: Namespace) -> None:
    if args.save:
        df.write.parquet(args.save)
    else:
        df.show(truncate=60)


def _list_command(_: Namespace) -> None:
    for name, job in get_all_jobs().items():
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")


def _build_parser() -> ArgumentParser:
    options_parser = ArgumentParser(add_help=False)
    for field in fields(ImportOptions):
        action = BooleanOptionalAction if field.type is bool else "store"
        flag = "--" + field.name.replace("_", "-")
        options_parser.add_argument(flag, action=action, default=field.default)
    import_parser = ArgumentParser(add_help=False, parents=[options_parser])
    import_parser.add_argument(
        "--attachments", help="read the uploaded files from this folder"
    )
    save_parser = ArgumentParser(add_help=False)
    save_parser.add_argument("--save", help="write all rows to this new Parquet folder")

    parser = ArgumentParser(prog="batchbook", description=__doc__)
    commands = parser.add_subparsers(required=True)

    command = commands.add_parser(
        "import", parents=[import_parser], help="import all waiting jobs"
    )
    command.add_argument("data_dir")
    command.add_argument("output_dir")
    command.add_argument(
        "--uploads-only", action="store_true", help="skip jobs without a file"
    )
    command.add_argument(
        "--batches", nargs="+", type=int, metavar="ID", help="try only these jobs"
    )
    command.set_defaults(handle=_import_command)

    command = commands.add_parser(
        "watch", parents=[import_parser], help="import jobs as they arrive"
    )
    command.add_argument(
        "inbox", help="the folder in which Parquet files of jobs arrive"
    )
    command.add_argument("data_dir")
    command.add_argument("output_dir")
    command.add_argument(
        "--files-inbox", help="wait for attachments to arrive in this folder"
    )
    command.add_argument(
        "--every", default="1 minute", help="how often to look for new jobs"
    )
    command.add_argument(
        "--once", action="store_true", help="stop when the inbox is worked off"
    )
    command.set_defaults(handle=_watch_command)

    command = commands.add_parser(
        "run", parents=[options_parser, save_parser], help="run one job or report"
    )
    command.add_argument("job", choices=get_all_jobs(), metavar="job")
    command.add_argument("data_dir")
    command.add_argument(
        "--output-dir", help="where a job that writes tables publishes them"
    )
    command.set_defaults(handle=_run_command)

    command = commands.add_parser(
        "read", parents=[save_parser], help="read a published table"
    )
    command.add_argument("output_dir")
    command.add_argument("table")
    command.set_defaults(handle=_read)

    commands.add_parser("list", help="list the jobs and reports").set_defaults(
        handle=_list_command
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    args.handle(args)
