"""Load or index RDF files, export tables as RDF, or run a ready-made job."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tripleframe.errors import TripleframeError
from tripleframe.loading.archive import LOOKUP_TERMS, ArchiveIndex
from tripleframe.loading.folders import load_crawl, load_dumps
from tripleframe.mapping.export import export_triples
from tripleframe.plans.catalog import all_jobs
from tripleframe.session import build_session
from tripleframe.sinks.shards import write_shards


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tripleframe").setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    try:
        options.action(options)
    except TripleframeError as error:
        raise SystemExit(str(error)) from None


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tripleframe", description=__doc__)
    commands = parser.add_subparsers(required=True)
    mode_parser = ArgumentParser(add_help=False)
    mode_parser.add_argument(
        "--mode", default="errorifexists", help="Spark's save mode"
    )
    output_parser = ArgumentParser(add_help=False, parents=[mode_parser])
    output_parser.add_argument(
        "--output", help="write the result here instead of showing its first rows"
    )

    load = commands.add_parser(
        "load", parents=[mode_parser], help="load RDF files into a table"
    )
    load.add_argument("folder")
    load.add_argument("target")
    load.add_argument(
        "--pattern", default="*", help="which files under the folder to load"
    )
    load.add_argument(
        "--dumps", action="store_true", help="quarantine bad lines, not whole files"
    )
    load.set_defaults(action=_load)

    export = commands.add_parser(
        "export", parents=[mode_parser], help="export tables by a mapping"
    )
    export.add_argument("mapping")
    export.add_argument("target")
    export.add_argument("--query", help="the rows for a mapping that names no tables")
    export.add_argument("--format", help="ntriples (the default), nquads or turtle")
    export.add_argument(
        "--table", action="append", default=[], metavar="NAME=PARQUET_PATH"
    )
    export.add_argument(
        "--verify", action="store_true", help="read the output back and count it"
    )
    export.set_defaults(action=_export)

    shard = commands.add_parser(
        "shard", help="write a statement table as shards for a bulk loader"
    )
    shard.add_argument("table")
    shard.add_argument("target")
    shard.add_argument("--max-lines", type=int, default=10_000)
    shard.set_defaults(action=_run_shard)

    archive_parser = ArgumentParser(add_help=False)
    archive_parser.add_argument("archive", help="the folder of RDF files")
    archive_parser.add_argument("index", help="the folder of its index")
    index = commands.add_parser(
        "index", parents=[archive_parser, mode_parser], help="index files in place"
    )
    index.add_argument(
        "--pattern", default="*", help="which files under the folder to index"
    )
    index.set_defaults(action=_run_index)

    lookup = commands.add_parser(
        "lookup", parents=[archive_parser, output_parser], help="search indexed files"
    )
    for term in LOOKUP_TERMS:
        lookup.add_argument(f"--{term}")
    lookup.set_defaults(action=_run_lookup)

    run = commands.add_parser(
        "run", parents=[output_parser], help="run a ready-made job"
    )
    run.add_argument("job", choices=sorted(all_jobs()), metavar="job")
    run.add_argument("data_dir", help="the folder of Parquet tables")
    run.set_defaults(action=_run_job)

    commands.add_parser("jobs", help="list the ready-made jobs").set_defaults(
        action=_list_jobs
    )
    return parser


def _load(options: Namespace) -> None:
    loader = load_dumps if options.dumps else load_crawl
    path_args = options.folder, options.pattern, options.target
    result = loader(build_session(), *path_args, options.mode, decompress=True)
    print(
        f"{result.statements.count()} loaded, {result.quarantine.count()} quarantined"
    )


def _export(options: Namespace) -> None:
    spark = build_session()
    for name, _, path in (table.partition("=") for table in options.table):
        spark.read.parquet(path).createOrReplaceTempView(name)
    export_args = options.query, options.target, options.mapping, options.format
    export_triples(spark, *export_args, mode=options.mode, verify=options.verify)


def _run_shard(options: Namespace) -> None:
    statements = build_session().read.parquet(options.table)
    shards = write_shards(statements, options.target, options.max_lines, is_stored=True)
    print(f"{shards.count()} shards written")


def _run_index(options: Namespace) -> None:
    index = _open_archive_index(options).build(options.pattern, options.mode)
    print(
        f"{index.files().count()} files indexed, {index.unreadable().count()} unreadable"
    )


def _run_lookup(options: Namespace) -> None:
    filters = {
        term: vars(options)[term]
        for term in LOOKUP_TERMS
        if vars(options)[term] is not None
    }
    _show_or_write(_open_archive_index(options).lookup(**filters), options)


def _open_archive_index(options: Namespace) -> ArchiveIndex:
    return ArchiveIndex(
        build_session(), options.archive, options.index, decompress=True
    )


def _run_job(options: Namespace) -> None:
    _show_or_write(all_jobs()[options.job](build_session(), options.data_dir), options)


def _show_or_write(result: DataFrame, options: Namespace) -> None:
    if options.output is None:
        result.show(truncate=60)
    else:
        result.write.mode(options.mode).parquet(options.output)


def _list_jobs(options: Namespace) -> None:
    for name, job in sorted(all_jobs().items()):
        print(f"{name:28}{job.__doc__.splitlines()[0]}")


if __name__ == "__main__":
    main()
