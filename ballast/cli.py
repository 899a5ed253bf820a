"""Run the jobs and queries of the library from the command line."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from ballast.analysis.panel import PANEL_YEARS, YearRange, with_risk
from ballast.model.classifiers import CANDIDATES, MAX_FIT_ROWS
from ballast.plans import exports, master, rebuild, reports, training
from ballast.queries.catalogue import QUERIES
from ballast.schema import FILING_FIELDS, INPUT_TABLES, to_ddl
from ballast.session import build_session, scale_shuffle_partitions
from ballast.sources.releases import RELEASE_PATTERN
from ballast.sources.tables import export_csv, read_table, table_path, write_parquet
from ballast.sources.warehouse import Warehouse
from ballast.streaming import catch_up, releases, returns

REPORTS = {
    "overview": reports.overview_report,
    "sectors": reports.sector_peer_report,
    "evidence": reports.model_evidence_report,
}

# Tables that are assembled from several stored parts at read time.
ASSEMBLED_TABLES = {
    master.MASTER: master.load_master,
    releases.LOADED_RECORDS: releases.loaded_records,
    returns.SCORECARD: returns.live_scorecard,
}
MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and show the first rows of its result."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("ballast").setLevel(logging.INFO)
    result_df = options.run(options)
    if result_df is not None:
        result_df.show(MAX_DISPLAY_ROWS, truncate=40)


def _rebuild(options: Namespace) -> DataFrame:
    """Rebuild the master, every analysis and the model from a folder of release files."""
    warehouse = _open_warehouse(options)
    earlier_df = (
        warehouse.spark.read.schema(to_ddl(FILING_FIELDS)).parquet(options.earlier)
        if options.earlier
        else None
    )
    return rebuild.rebuild(
        warehouse,
        options.folder,
        earlier_df,
        options.pattern,
        YearRange(*options.years),
        options.models,
        options.max_fit_rows,
    )


def _merge(options: Namespace) -> None:
    """Merge a folder of new release files into the stored master."""
    master.merge_releases(
        _open_warehouse(options),
        options.folder,
        options.pattern,
        YearRange(*options.years),
    )


def _analyse(options: Namespace) -> DataFrame:
    """Bring every analysis and the model up to date with the stored master."""
    warehouse = _open_warehouse(options)
    return rebuild.analyse(
        warehouse, master.load_master(warehouse), options.models, options.max_fit_rows
    )


def _forecast(options: Namespace) -> None:
    """Store, for each recent return of the stored master, the chance of being at risk a year later."""
    warehouse = _open_warehouse(options)
    training.publish_forecast(
        warehouse, with_risk(master.load_master(warehouse)), options.max_fit_rows
    )


def _score(options: Namespace) -> None:
    """Score a folder of new release files with the stored model."""
    training.score_releases(
        _open_warehouse(options),
        options.folder,
        options.pattern,
        YearRange(*options.years),
    )


def _watch(options: Namespace) -> None:
    """Keep a table current from a folder: loaded records from release files, the others from Parquet returns."""
    warehouse = _open_warehouse(options)
    if options.table == releases.LOADED_RECORDS:
        writer = releases.load_releases(warehouse, options.folder, options.pattern)
    else:
        build_writer = (
            returns.upsert_master
            if options.table == master.MASTER
            else returns.track_scorecard
        )
        writer = build_writer(
            warehouse,
            returns.watch_returns(warehouse.spark, options.folder),
            YearRange(*options.years),
        )
    if options.every:
        writer.trigger(processingTime=options.every).start().awaitTermination()
    else:
        catch_up(writer)


def _dashboard(options: Namespace) -> DataFrame:
    """Publish the tables behind the dashboard's pages."""
    warehouse = _open_warehouse(options)
    request_dfs = (
        read_table(warehouse.spark, options.requests, name)
        for name in reports.DASHBOARD_REQUESTS
    )
    return reports.refresh_dashboard(warehouse, *request_dfs)


def _report(options: Namespace) -> DataFrame:
    """Publish the tables of a standing report on the stored master."""
    warehouse = _open_warehouse(options)
    return REPORTS[options.report](warehouse, master.load_master(warehouse))


def _export(options: Namespace) -> None:
    """Write a stored table as CSV."""
    warehouse = _open_warehouse(options)
    loader = ASSEMBLED_TABLES.get(options.table)
    export_csv(
        loader(warehouse) if loader else warehouse.read(options.table), options.output
    )


def _deliver(options: Namespace) -> DataFrame:
    """Write the scored master and the main analyses as CSV into the warehouse, and check that they read back."""
    return exports.export_results(_open_warehouse(options))


def _list_superseded(options: Namespace) -> None:
    """List the folders of old versions of a stored table, which you may remove once no job is reading them."""
    warehouse = _open_warehouse(options)
    is_master = options.table == master.MASTER
    for folder in (
        master.master_store(warehouse).superseded()
        if is_master
        else warehouse.superseded(options.table)
    ):
        print(folder)


def _query(options: Namespace) -> DataFrame | None:
    """Run a named query on a folder of input tables."""
    spark = build_session()
    scale_shuffle_partitions(
        spark, *(table_path(options.data, name) for name in INPUT_TABLES)
    )
    result_df = QUERIES[options.name](spark, options.data)
    return write_parquet(result_df, options.output) if options.output else result_df


def _list(_: Namespace) -> None:
    """List the named queries."""
    for name, query in QUERIES.items():
        print(f"{name:30}{inspect.getdoc(query)}")


def _open_warehouse(options: Namespace) -> Warehouse:
    """Open the warehouse, scaling shuffle partitions to the size of the master table and the command's inputs."""
    spark = build_session()
    input_paths = (getattr(options, name, None) for name in ("folder", "earlier"))
    scale_shuffle_partitions(
        spark, f"{options.warehouse}/{master.MASTER}", *filter(None, input_paths)
    )
    return Warehouse(spark, options.warehouse)


def _build_parser() -> ArgumentParser:
    warehouse_args = ArgumentParser(add_help=False)
    warehouse_args.add_argument(
        "--warehouse", required=True, help="the folder that holds all stored outputs"
    )

    input_args = ArgumentParser(add_help=False)
    input_args.add_argument("folder", help="the folder that the input files lie in")
    input_args.add_argument(
        "--pattern",
        default=RELEASE_PATTERN,
        help="names of release files (default: %(default)s)",
    )
    input_args.add_argument(
        "--years",
        nargs=2,
        type=int,
        default=(PANEL_YEARS.first, PANEL_YEARS.last),
        metavar=("FIRST", "LAST"),
        help="tax years of the panel (default: %(default)s)",
    )

    fit_args = ArgumentParser(add_help=False)
    fit_args.add_argument(
        "--max-fit-rows",
        type=int,
        default=MAX_FIT_ROWS,
        help="the most returns to fit on (default: %(default)s)",
    )
    model_args = ArgumentParser(add_help=False, parents=[fit_args])
    model_args.add_argument(
        "--models",
        nargs="+",
        choices=CANDIDATES,
        default=CANDIDATES,
        help="classifiers to compare",
    )

    parser = ArgumentParser(prog="ballast", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        handler: Callable[[Namespace], DataFrame | None],
        *parents: ArgumentParser,
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command(
        "rebuild", _rebuild, input_args, warehouse_args, model_args
    ).add_argument(
        "--earlier", help="a Parquet table of typed returns from earlier releases"
    )
    add_command("merge", _merge, input_args, warehouse_args)
    add_command("analyse", _analyse, warehouse_args, model_args)
    add_command("forecast", _forecast, warehouse_args, fit_args)
    add_command("score", _score, input_args, warehouse_args)

    watch_parser = add_command("watch", _watch, input_args, warehouse_args)
    watch_parser.add_argument("--table", required=True, choices=ASSEMBLED_TABLES)
    watch_parser.add_argument(
        "--every", help="keep running, with batches this far apart, such as '5 minutes'"
    )

    add_command("dashboard", _dashboard, warehouse_args).add_argument(
        "requests",
        help=f"a folder with the tables {', '.join(reports.DASHBOARD_REQUESTS)}",
    )
    add_command("report", _report, warehouse_args).add_argument(
        "report", choices=REPORTS
    )

    export_parser = add_command("export", _export, warehouse_args)
    export_parser.add_argument(
        "table", help="the name of a stored table, such as hidden_gems"
    )
    export_parser.add_argument("output", help="a new folder")

    add_command("deliver", _deliver, warehouse_args)
    add_command("superseded", _list_superseded, warehouse_args).add_argument(
        "table", help="the name of a stored table, such as master"
    )

    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name",
        choices=QUERIES,
        metavar="name",
        help="one of the names that the list command shows",
    )
    query_parser.add_argument("data", help="the folder with the input tables")
    query_parser.add_argument(
        "--output", help="a new folder to write the result to as Parquet"
    )

    add_command("list", _list)
    return parser
