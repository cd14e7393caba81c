"""Portfolio and bond analytics queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parlane.analytics import (
    anomalies,
    curve,
    models,
    outliers,
    portfolios,
    value_at_risk,
    yields,
)
from parlane.sources.tables import Tables


def portfolio_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily market value per portfolio, with subtotals by security type and totals per currency."""
    return portfolios.compute_valuation(Tables(spark, data_dir).prices)


def portfolio_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value-weighted duration, convexity and spread per portfolio and day."""
    tables = Tables(spark, data_dir)
    return portfolios.compute_risk_measures(tables.bonds, tables.prices)


def portfolio_key_rate_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's DV01 (loss per basis point) at each of the 18 key rate tenors."""
    tables = Tables(spark, data_dir)
    return portfolios.compute_key_rate_exposure(tables.bonds, tables.prices)


def position_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each portfolio's buys and sells from changes in its daily holdings."""
    return portfolios.detect_position_changes(Tables(spark, data_dir).prices)


def portfolio_monthly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's monthly price return as a growth factor, excluding the effect of trades."""
    return portfolios.compute_monthly_returns(Tables(spark, data_dir).prices)


def portfolio_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-day 95% VaR and expected shortfall per portfolio by historical simulation over all past days."""
    tables = Tables(spark, data_dir)
    return value_at_risk.compute_historical_var(tables.prices, tables.calendar)


def issuer_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five issuers by market value per portfolio and day."""
    return portfolios.compute_issuer_concentration(Tables(spark, data_dir).prices)


def portfolio_return_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each portfolio's daily return into carry, curve, spread and residual effects."""
    return curve.compute_return_attribution(*Tables(spark, data_dir).feeds)


def implied_yields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bond's daily implied yield as a sanity check across both feeds."""
    tables = Tables(spark, data_dir)
    return yields.compute_implied_yields(tables.bonds, tables.prices)


def implied_curve_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit daily yield curve moves from price changes and key rate durations."""
    return curve.fit_implied_curve_moves(*Tables(spark, data_dir).feeds)


def spread_outlier_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily spread outliers, clipping iteratively so that extreme outliers don't mask smaller ones."""
    return outliers.find_spread_outliers(Tables(spark, data_dir).bonds)


def feed_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute anomaly scores for daily prices and analytics against each security's history and its peers."""
    return anomalies.compute_anomaly_scores(*Tables(spark, data_dir).feeds)


def risk_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster bonds into eight peer groups by key rate profile."""
    return models.cluster_peer_groups(Tables(spark, data_dir).bonds)


def security_type_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each bond's security type from its analytics and return it with the vendor's label."""
    tables = Tables(spark, data_dir)
    return models.predict_security_types(
        tables.bonds, tables.prices, is_test=models.held_out()
    )


def missing_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate price imputation by comparing estimated and actual prices of held-out bonds."""
    estimates = curve.estimate_prices(
        *Tables(spark, data_dir).feeds, held_out=models.held_out()
    )
    return estimates.filter(models.held_out()).filter("actual_price is not null")
