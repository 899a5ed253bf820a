"""Shared query inputs, built from the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ballast.analysis import gems, panel, peers
from ballast.sources.pieces import land_records
from ballast.sources.scratch import new_scratch_path, materialize
from ballast.sources.tables import read_table


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its expected schema."""
    return read_table(spark, data_dir, name)


def read_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw filings table."""
    return table(spark, data_dir, "filings")


def scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the scored master table lazily, for single-pass analyses."""
    return panel.with_risk(panel.build_master(read_filings(spark, data_dir)))


def stage_scored_master(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Materialize the given columns of the scored master table, so multi-pass analyses compute them only once."""
    return materialize(scored(spark, data_dir).select(*dict.fromkeys(columns)))


def stage_with_peer_groups(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Stage the given columns with `stage_scored_master` and add each filing's peer group."""
    return peers.with_peer_groups(
        stage_scored_master(spark, data_dir, *peers.PEER_FIELDS, *columns)
    )


def load_gems(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Return the unranked hidden gems with their impact columns and any requested master table columns."""
    return gems.select_gems(
        materialize(
            gems.with_impact(
                stage_scored_master(spark, data_dir, *gems.GEM_INPUTS, *columns)
            )
        )
    )


def land_releases(spark: SparkSession, data_dir: str) -> str:
    """Write the inbox files as CSV to a scratch landing directory and return its path."""
    landing_dir = new_scratch_path(spark, "landing")
    land_records(table(spark, data_dir, "inbox_records"), landing_dir)
    return landing_dir
