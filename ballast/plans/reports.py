"""Publish the dashboard's page tables and the three standard reports."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from ballast.analysis import (
    brand_map,
    distributions,
    evidence,
    gems,
    lookups,
    panel,
    peers,
    quality,
    scorecards,
    sector_study,
    stress,
    views,
)
from ballast.operators.concurrency import run_concurrently
from ballast.operators.frames import union_all
from ballast.plans.analyses import HIDDEN_GEMS, SCORED_MASTER
from ballast.sources.warehouse import Warehouse

Analysis = Callable[[DataFrame], DataFrame]

DASHBOARD_REQUESTS = ("org_lookups", "shock_settings", "saved_views")

OVERVIEW_TABLES: Mapping[str, Analysis] = {
    "risk_rates": scorecards.risk_rates,
    "missing_rates": quality.missing_rates,
    "money_histograms": distributions.money_histograms,
    "revenue_ecdf": distributions.revenue_ecdf,
    "feature_histograms": distributions.feature_histograms,
    "ratio_outlier_shares": quality.ratio_outlier_shares,
}
SECTOR_TABLES: Mapping[str, Analysis] = {
    "group_box_stats": sector_study.group_box_stats,
    "sector_size_pivot": sector_study.sector_size_pivot,
    "sector_risk_rates": scorecards.sector_risk_rates,
    "gov_grant_sectors": sector_study.gov_grant_sectors,
    "gov_quintile_risk": sector_study.gov_quintile_risk,
}
EVIDENCE_TABLES: Mapping[str, Analysis] = {
    "feature_shape": evidence.feature_shape,
    "decile_risk_curves": evidence.decile_risk_curves,
    "feature_correlations": evidence.feature_correlations,
    "feature_effect_sizes": evidence.feature_effect_sizes,
    "label_threshold_shares": evidence.label_threshold_shares,
    "sector_score_boxes": sector_study.sector_score_boxes,
}


def refresh_dashboard(
    warehouse: Warehouse,
    org_lookups: DataFrame,
    shock_settings: DataFrame,
    saved_views: DataFrame,
) -> DataFrame:
    """Publish the tables for the six dashboard pages from the stored scored master and gems; return row counts."""
    stored_gems = warehouse.read(HIDDEN_GEMS)

    def build_org_snapshots(scored: DataFrame) -> DataFrame:
        grouped = (
            scored if "peer_group" in scored.columns else peers.with_peer_groups(scored)
        )
        return lookups.org_snapshots(grouped, org_lookups)

    page_analyses: Mapping[str, Analysis] = {
        "executive_kpis": scorecards.executive_kpis,
        "resilience_histogram": scorecards.resilience_histogram,
        "state_scorecard": scorecards.state_scorecard,
        "sector_scorecard": scorecards.sector_scorecard,
        "org_snapshots": build_org_snapshots,
        "tier_counts": scorecards.tier_counts,
        "explorer_watchlist": partial(views.explorer_watchlist, views=saved_views),
        "custom_shock_impact": partial(
            stress.custom_shock_impact, settings=shock_settings
        ),
        "gem_summary": lambda _: gems.gem_summary(stored_gems),
        "gem_finder": lambda _: views.gem_finder(stored_gems, saved_views),
        "brand_map_insights": partial(brand_map.brand_map_insights, views=saved_views),
        "filter_options": views.filter_options,
    }
    tables = _publish_each(warehouse, page_analyses, warehouse.read(SCORED_MASTER))
    return union_all(
        df.agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, df in tables.items()
    )


def overview_report(warehouse: Warehouse, master: DataFrame) -> DataFrame:
    """Publish the distribution tables for the data overview, and return summary statistics for the panel."""
    scored = panel.with_risk(master)
    _publish_each(warehouse, OVERVIEW_TABLES, scored)
    return scorecards.panel_facts(scored)


def sector_peer_report(warehouse: Warehouse, master: DataFrame) -> DataFrame:
    """Publish the sector and size class comparisons, and return the highest- and lowest-risk sectors."""
    tables = _publish_each(warehouse, SECTOR_TABLES, panel.with_risk(master))
    return scorecards.sector_extremes(tables["sector_risk_rates"])


def model_evidence_report(warehouse: Warehouse, master: DataFrame) -> DataFrame:
    """Publish the evidence for model selection, and return the class balance and the standout features."""
    scored = panel.with_risk(master)
    tables = _publish_each(warehouse, EVIDENCE_TABLES, scored)
    return evidence.standout_features(
        scored, tables["feature_effect_sizes"], tables["feature_shape"]
    )


def _publish_each(
    warehouse: Warehouse, analyses: Mapping[str, Analysis], scored: DataFrame
) -> dict[str, DataFrame]:
    def publish(name: str) -> DataFrame:
        return warehouse.publish(name, analyses[name](scored))

    published = run_concurrently(
        warehouse.spark, *(partial(publish, name) for name in analyses)
    )
    return dict(zip(analyses, published, strict=True))
