"""Runnable jobs: each takes a Spark session and the folder holding the input tables.

Every job reads the tables of that folder (``request_log.parquet`` and the
dimension tables), runs with the default report parameters unless others are
given, and returns its result as a DataFrame. Jobs whose purpose is to write
(the conformed log, exports, report datasets, streams) write under the shared
folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt
import secrets
import threading
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from leadlens.operators import attribution, breakdowns, channels, conform, enrich, forecast, growth, kpis, ordered, quality, repair, restatement, scoring, shareable, slices, trends, visits
from leadlens.operators.measures import rollup
from leadlens.params import SliceParams
from leadlens.plans import chart_labels as labels
from leadlens.plans import report_cube as cube
from leadlens.plans import reports, scorecards
from leadlens.plans import revenue_drivers as drivers
from leadlens.schema import (
    CHANNEL_SPEND,
    FEED_BATCHES,
    IP_PREFIXES,
    LEAD_OWNERS,
    LOG_COLUMNS,
    REQUEST_LOG,
    SERVICE_PRICES,
    VISIT_LOG,
)
from leadlens.sources import export, feed
from leadlens.sources.storage import new_run_dir, stream_dir
from leadlens.sources.tables import conformed_log, dimension, raw_log, read_table

DEFAULT = SliceParams()


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conformed_log(spark, tables_dir)


def _chosen(spark: SparkSession, tables_dir: str, params: SliceParams) -> SliceParams:
    """The parameters with the path of the service that their label names."""
    if params.service_label is None:
        return params
    found = slices.resolve_service_label(_log(spark, tables_dir), params.service_label).first()
    if found is None:
        raise ValueError(f"no service in the log has the label {params.service_label!r}")
    return replace(params, service=found.path, service_label=None)


def _slice(spark: SparkSession, tables_dir: str, params: SliceParams) -> DataFrame:
    return slices.current_slice(_log(spark, tables_dir), _chosen(spark, tables_dir, params))


def _both_periods(spark: SparkSession, tables_dir: str, params: SliceParams) -> DataFrame:
    """The rollup of the report range and the period before it, written so that the log is scanned once."""
    path = new_run_dir(spark, "period_rollup")
    rollup(reports.both_periods(_log(spark, tables_dir), params)).write.parquet(path)
    return spark.read.parquet(path)


def _dim(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return dimension(spark, tables_dir, name)


# Conformed log, cleaning, enrichment and validation.


def conform_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The conformed log, written once as a month-partitioned table and read back."""
    return _log(spark, tables_dir).select(*LOG_COLUMNS)


def clamp_future(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.datetime = dt.datetime(2027, 1, 1),
    offset: dt.timedelta = dt.timedelta(hours=1),
) -> DataFrame:
    """Event times after an as-of instant moved to a fixed offset before it, with a flag per row."""
    return conform.clamp_future(_log(spark, tables_dir), as_of, offset)


def audit_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule violation counts of the raw log, written as a validation table and read back."""
    result = quality.audit_log(
        _log(spark, tables_dir),
        raw_log(spark, tables_dir),
        _dim(spark, tables_dir, SERVICE_PRICES),
        _dim(spark, tables_dir, CHANNEL_SPEND),
        _dim(spark, tables_dir, IP_PREFIXES),
    )
    path = new_run_dir(spark, "audit_log")
    result.coalesce(1).write.parquet(path)
    return spark.read.parquet(path)


def repair_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log with known country and channel names and prices for missing revenue, written as a table.

    Records without a valid time go to a quarantine table next to it, as received.
    """
    received = _log(spark, tables_dir)
    path = new_run_dir(spark, "repaired_log")
    conform.as_received(received.where("ts is null")).write.parquet(f"{path}/quarantine")
    prefixes = _dim(spark, tables_dir, IP_PREFIXES)
    # The names are written first, so that the planner knows how small they are.
    repair.listed_names(received, "country", prefixes).write.parquet(f"{path}/countries")
    channel_names = repair.listed_names(received, "marketing_source", _dim(spark, tables_dir, CHANNEL_SPEND), dashes=True)
    channel_names.write.parquet(f"{path}/channels")
    names = (spark.read.parquet(f"{path}/{kind}") for kind in ("countries", "channels"))
    repair.repair_log(received, *names, prefixes, _dim(spark, tables_dir, SERVICE_PRICES)).write.parquet(f"{path}/log")
    return spark.read.parquet(f"{path}/log")


def country_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw country spellings grouped by normal form (case, spaces, Unicode), with a canonical name each."""
    return quality.country_spellings(_log(spark, tables_dir))


def route_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lead owners per row; the enriched log (with emp and dept) is written as a table."""
    log = _log(spark, tables_dir).select(*LOG_COLUMNS)
    enriched = enrich.assign_owners(log, _dim(spark, tables_dir, LEAD_OWNERS), ["seq"])
    path = new_run_dir(spark, "enriched_log")
    enriched.write.parquet(path)
    return spark.read.parquet(path).select("seq", "slot", "emp", "dept")


def owner_workload(spark: SparkSession, tables_dir: str, params: SliceParams = DEFAULT) -> DataFrame:
    """Leads, contracts, revenue and conversion per lead owner over the current slice."""
    return enrich.owner_workload(_slice(spark, tables_dir, params), _dim(spark, tables_dir, LEAD_OWNERS))


def price_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row's listed price, the revenue it implies, and whether the logged revenue agrees."""
    return enrich.price_requests(_log(spark, tables_dir), _dim(spark, tables_dir, SERVICE_PRICES))


def country_from_ip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row's country located from the first two octets of its address, and whether it agrees."""
    return enrich.country_from_ip(_log(spark, tables_dir), _dim(spark, tables_dir, IP_PREFIXES))


# Sources and sinks.


def export_log_csv(spark: SparkSession, tables_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Write the whole enriched log as a dated CSV export and read it back."""
    log = _log(spark, tables_dir).select(*LOG_COLUMNS)
    enriched = enrich.assign_owners(log, _dim(spark, tables_dir, LEAD_OWNERS), ["seq"])
    folder = export.export_log_csv(enriched, new_run_dir(spark, "export_csv"), run_date or dt.date.today())
    return export.read_csv_export(spark, folder)


def export_log_json(spark: SparkSession, tables_dir: str, compression: str = "gzip") -> DataFrame:
    """Write the conformed log as JSON Lines in arrival order, compressed unless told otherwise, and read it back."""
    folder = export.export_log_json(_log(spark, tables_dir), new_run_dir(spark, "export_json"), compression)
    return export.read_json_export(spark, folder)


def shareable_log(spark: SparkSession, tables_dir: str, k: int = 10, secret: str | None = None) -> DataFrame:
    """The visit log as CSV for use outside, without addresses and in groups of at least k visitors.

    Unless a secret is given, every run draws its own, so that codes of different exports cannot be linked.
    """
    base = new_run_dir(spark, "shareable_log")
    tables = iter(range(3))

    def save(groups: DataFrame) -> DataFrame:
        path = f"{base}/small_groups/{next(tables)}"
        groups.write.parquet(path)
        return spark.read.parquet(path)

    export.write_csv(shareable.shareable_log(_visits(spark, tables_dir), secret or secrets.token_hex(32), save, k), f"{base}/log")
    return export.read_csv_export(spark, f"{base}/log", shareable.SHARED_SCHEMA)


def load_feed_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of every valid snapshot message; bad bodies go to a quarantine table, rows to the log table."""
    snapshots = read_table(spark, tables_dir, FEED_BATCHES).where("kind = 'snapshot'")
    owners = _dim(spark, tables_dir, LEAD_OWNERS)
    base = new_run_dir(spark, "feed_snapshots")
    parsed = feed.parse_bodies(snapshots).persist()
    try:
        feed.quarantine(parsed, ("snapshot",)).write.parquet(f"{base}/quarantine")
        feed.with_owners(feed.snapshot_records(parsed), owners).write.parquet(f"{base}/log")
    finally:
        parsed.unpersist()
    return spark.read.parquet(f"{base}/log")


def feed_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day of receipt and message kind: messages, invalid bodies, empty and repeated increments."""
    return feed.feed_quality(read_table(spark, tables_dir, FEED_BATCHES))


# Filters.


def date_bounds(spark: SparkSession, tables_dir: str, floor: dt.date = dt.date(2024, 1, 1)) -> DataFrame:
    """First and last event date of the log and the default report range."""
    return slices.date_bounds(_log(spark, tables_dir), floor)


def filter_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The countries and services (with display labels) the report filters offer."""
    return slices.filter_options(_log(spark, tables_dir))


def resolve_service_label(spark: SparkSession, tables_dir: str, label: str = "Threatwatch") -> DataFrame:
    """The service path that a service display label selects."""
    return slices.resolve_service_label(_log(spark, tables_dir), label)


def current_slice(spark: SparkSession, tables_dir: str, params: SliceParams = DEFAULT) -> DataFrame:
    """Conformed rows in the report range, optionally for one country and one service."""
    return _slice(spark, tables_dir, params).select(*LOG_COLUMNS)


def previous_period_slice(spark: SparkSession, tables_dir: str, params: SliceParams = DEFAULT) -> DataFrame:
    """Conformed rows of the equally long period just before the report range."""
    params = _chosen(spark, tables_dir, params)
    return slices.previous_slice(_log(spark, tables_dir), params).select(*LOG_COLUMNS)


# KPIs.


def kpi_summary(spark: SparkSession, tables_dir: str, params: SliceParams = DEFAULT) -> DataFrame:
    """One row of headline KPIs over the current slice."""
    return kpis.kpi_summary(_slice(spark, tables_dir, params))


def net_roi(spark: SparkSession, tables_dir: str, params: SliceParams = DEFAULT) -> DataFrame:
    """Total marketing spend and the net return of current-slice revenue on it."""
    return kpis.net_roi(_slice(spark, tables_dir, params), _dim(spark, tables_dir, CHANNEL_SPEND))


def period_comparison(spark: SparkSession, tables_dir: str, params: SliceParams = DEFAULT) -> DataFrame:
    """Current revenue and contracts against the previous period, with changes and directions."""
    params = _chosen(spark, tables_dir, params)
    return kpis.period_comparison(_log(spark, tables_dir), params)


def like_for_like_comparison(spark: SparkSession, tables_dir: str, params: SliceParams = DEFAULT) -> DataFrame:
    """Period comparison whose previous period also applies the country and service filters."""
    params = _chosen(spark, tables_dir, params)
    return kpis.period_comparison(_log(spark, tables_dir), params, like_for_like=True)


def top_market(spark: SparkSession, tables_dir: str, params: SliceParams = DEFAULT) -> DataFrame:
    """The country with the most revenue in the current slice."""
    return kpis.top_market(_slice(spark, tables_dir, params))


def report_cube(spark: SparkSession, tables_dir: str, params: SliceParams = DEFAULT) -> DataFrame:
    """The reports' headline figures for every choice of country and service at once, and for all."""
    services = slices.service_paths(_log(spark, tables_dir))
    return cube.report_cube(_both_periods(spark, tables_dir, params), services, _dim(spark, tables_dir, CHANNEL_SPEND), params)


def revenue_drivers(spark: SparkSession, tables_dir: str, params: SliceParams = DEFAULT) -> DataFrame:
    """The change in revenue since the previous period, split by every set of dimensions into more and better leads."""
    return drivers.revenue_drivers(_both_periods(spark, tables_dir, params), params)


def kpi_grid_country_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPIs for every country and month at once, with the change from the month before."""
    return kpis.kpi_grid_country_month(_log(spark, tables_dir))


def window_kpi_summary(spark: SparkSession, tables_dir: str, n: int = 500) -> DataFrame:
    """KPIs over the last N arrivals only, as a live dashboard sees them."""
    return kpis.kpi_summary(ordered.last_n_records(_log(spark, tables_dir), n))


# Breakdowns.


def requests_by_country(spark: SparkSession, tables_dir: str, params: SliceParams = DEFAULT, k: int = 8) -> DataFrame:
    """The k countries with the most requests in the current slice."""
    return breakdowns.requests_by_country(_slice(spark, tables_dir, params), k)


def top_countries_by_revenue(
    spark: SparkSession, tables_dir: str, params: SliceParams = DEFAULT, k: int = 8
) -> DataFrame:
    """The k countries with the most revenue in the current slice."""
    return breakdowns.top_countries_by_revenue(_slice(spark, tables_dir, params), k)


def revenue_by_country(spark: SparkSession, tables_dir: str, params: SliceParams = DEFAULT) -> DataFrame:
    """Revenue of every country in the current slice."""
    return breakdowns.revenue_by_country(_slice(spark, tables_dir, params))


def revenue_by_industry(spark: SparkSession, tables_dir: str, params: SliceParams = DEFAULT) -> DataFrame:
    """Revenue per industry sector with its share of the total."""
    return breakdowns.revenue_by_industry(_slice(spark, tables_dir, params))


def revenue_by_service(spark: SparkSession, tables_dir: str, params: SliceParams = DEFAULT) -> DataFrame:
    """Revenue and deals per requested service with a readable service name."""
    return breakdowns.revenue_by_service(_slice(spark, tables_dir, params), _dim(spark, tables_dir, SERVICE_PRICES))


def revenue_by_channel(spark: SparkSession, tables_dir: str, params: SliceParams = DEFAULT) -> DataFrame:
    """Revenue and leads per marketing channel, listed or not."""
    return breakdowns.revenue_by_channel(_slice(spark, tables_dir, params))


def revenue_labels(spark: SparkSession, tables_dir: str, params: SliceParams = DEFAULT) -> DataFrame:
    """Revenue per country with full and compact money text."""
    return breakdowns.revenue_labels(_slice(spark, tables_dir, params))


def service_funnel(spark: SparkSession, tables_dir: str, params: SliceParams = DEFAULT) -> DataFrame:
    """Per service: requests, engagement, contracts, conversion and revenue against list price."""
    return breakdowns.service_funnel(_slice(spark, tables_dir, params), _dim(spark, tables_dir, SERVICE_PRICES))


def revenue_reconciliation(spark: SparkSession, tables_dir: str, params: SliceParams = DEFAULT) -> DataFrame:
    """Per month and service: logged revenue against list price times contracts, with rule-breaking rows."""
    return breakdowns.revenue_reconciliation(_slice(spark, tables_dir, params), _dim(spark, tables_dir, SERVICE_PRICES))


def country_scorecard(spark: SparkSession, tables_dir: str, params: SliceParams = DEFAULT) -> DataFrame:
    """Per country: leads, revenue and its share, contracts, conversion, satisfaction and growth."""
    return scorecards.country_scorecard(_slice(spark, tables_dir, params))


def distinct_visitors_approx(spark: SparkSession, tables_dir: str, params: SliceParams = DEFAULT) -> DataFrame:
    """Estimated distinct visitor addresses per country, with exact lead counts."""
    return breakdowns.distinct_visitors_approx(_slice(spark, tables_dir, params))


# Channels.


def channel_totals(spark: SparkSession, tables_dir: str, params: SliceParams = DEFAULT) -> DataFrame:
    """Spend, revenue and leads of every paid channel, also those without leads."""
    return channels.channel_totals(_slice(spark, tables_dir, params), _dim(spark, tables_dir, CHANNEL_SPEND))


def paid_traffic(spark: SparkSession, tables_dir: str, params: SliceParams = DEFAULT) -> DataFrame:
    """Current-slice rows that came through a paid channel."""
    rows = channels.paid_traffic(_slice(spark, tables_dir, params), _dim(spark, tables_dir, CHANNEL_SPEND))
    return rows.select(*LOG_COLUMNS)


def roi_by_channel(spark: SparkSession, tables_dir: str, params: SliceParams = DEFAULT) -> DataFrame:
    """Return on spend per paid channel."""
    return channels.roi_by_channel(_slice(spark, tables_dir, params), _dim(spark, tables_dir, CHANNEL_SPEND))


def cost_per_lead(spark: SparkSession, tables_dir: str, params: SliceParams = DEFAULT) -> DataFrame:
    """Spend per lead per paid channel."""
    return channels.cost_per_lead(_slice(spark, tables_dir, params), _dim(spark, tables_dir, CHANNEL_SPEND))


def channel_performance(spark: SparkSession, tables_dir: str, params: SliceParams = DEFAULT) -> DataFrame:
    """Every listed channel with spend, leads, revenue, contracts, conversion, ROI and cost per lead."""
    return channels.channel_performance(_slice(spark, tables_dir, params), _dim(spark, tables_dir, CHANNEL_SPEND))


def roi_trend(spark: SparkSession, tables_dir: str, params: SliceParams = DEFAULT) -> DataFrame:
    """Monthly ROI per paid channel at a flat cost per lead."""
    return channels.roi_trend(_slice(spark, tables_dir, params), _dim(spark, tables_dir, CHANNEL_SPEND))


def monthly_channel_kpis(spark: SparkSession, tables_dir: str, params: SliceParams = DEFAULT) -> DataFrame:
    """Leads, revenue, contracts and conversion per channel and month."""
    return channels.monthly_channel_kpis(_slice(spark, tables_dir, params))


# Trends.


def satisfaction_trend(spark: SparkSession, tables_dir: str, params: SliceParams = DEFAULT) -> DataFrame:
    """Average satisfaction per observed day."""
    return trends.satisfaction_trend(_slice(spark, tables_dir, params))


def monthly_revenue(spark: SparkSession, tables_dir: str, params: SliceParams = DEFAULT) -> DataFrame:
    """Revenue per observed month."""
    return trends.monthly_revenue(_slice(spark, tables_dir, params))


def daily_revenue(spark: SparkSession, tables_dir: str, params: SliceParams = DEFAULT) -> DataFrame:
    """Revenue per observed day."""
    return trends.daily_revenue(_slice(spark, tables_dir, params))


def daily_kpi_series(spark: SparkSession, tables_dir: str, params: SliceParams = DEFAULT) -> DataFrame:
    """Leads, revenue, contracts, satisfaction and conversion per observed day."""
    return trends.daily_kpi_series(_slice(spark, tables_dir, params))


def trailing_revenue_average(spark: SparkSession, tables_dir: str, params: SliceParams = DEFAULT) -> DataFrame:
    """For each observed day, the mean revenue of the last seven observed days."""
    return trends.trailing_revenue_average(_slice(spark, tables_dir, params))


def monthly_industry_share(spark: SparkSession, tables_dir: str, params: SliceParams = DEFAULT) -> DataFrame:
    """Each sector's share of revenue per month."""
    return trends.monthly_industry_share(_slice(spark, tables_dir, params))


def engagement_trend(spark: SparkSession, tables_dir: str, params: SliceParams = DEFAULT) -> DataFrame:
    """Monthly webinar and whitepaper requests, sign-ups and downloads."""
    return trends.engagement_trend(_slice(spark, tables_dir, params))


# Forecast and growth.


def forecast_baseline(spark: SparkSession, tables_dir: str, params: SliceParams = DEFAULT) -> DataFrame:
    """The forecast baseline: mean revenue of the last seven observed days, last day and its revenue."""
    return forecast.forecast_baseline(_slice(spark, tables_dir, params))


def revenue_forecast(spark: SparkSession, tables_dir: str, params: SliceParams = DEFAULT) -> DataFrame:
    """Seven forecast days after the last observed day, rising one percent a day."""
    return forecast.revenue_forecast(_slice(spark, tables_dir, params))


def forecast_backtest(spark: SparkSession, tables_dir: str, params: SliceParams = DEFAULT) -> DataFrame:
    """How far the revenue forecast of every past day would have missed, by days ahead."""
    return forecast.forecast_backtest(_slice(spark, tables_dir, params))


def forecast_summary(spark: SparkSession, tables_dir: str, params: SliceParams = DEFAULT) -> DataFrame:
    """Forecast total, daily average, growth over the last actual day and an outlook word."""
    return forecast.forecast_summary(_slice(spark, tables_dir, params))


def forecast_with_history(spark: SparkSession, tables_dir: str, params: SliceParams = DEFAULT) -> DataFrame:
    """The last thirty observed days followed by the seven forecast days."""
    return forecast.forecast_with_history(_slice(spark, tables_dir, params))


def forecast_by_country(spark: SparkSession, tables_dir: str, params: SliceParams = DEFAULT) -> DataFrame:
    """The seven-day forecast computed separately for every country."""
    return forecast.forecast_by_country(_slice(spark, tables_dir, params))


def growth_by_country(spark: SparkSession, tables_dir: str, params: SliceParams = DEFAULT) -> DataFrame:
    """Revenue growth from the first to the second half of each country's rows; top eight."""
    return growth.growth_by_country(_slice(spark, tables_dir, params))


# Arrival order.


def last_n_records(spark: SparkSession, tables_dir: str, n: int = 500) -> DataFrame:
    """The last N conformed rows by arrival, whatever their event time."""
    return ordered.last_n_records(_log(spark, tables_dir), n)


def lateness_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The arrival lateness profile per marketing channel."""
    return ordered.lateness_by_channel(_log(spark, tables_dir))


def arrival_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many whole days rows arrive behind the newest event time already received."""
    return ordered.arrival_lateness(_log(spark, tables_dir))


# Reports.


def _report(spark: SparkSession, tables_dir: str, report: str, params: SliceParams) -> DataFrame:
    params = _chosen(spark, tables_dir, params)
    return reports.run_report(
        report,
        _log(spark, tables_dir),
        params,
        _dim(spark, tables_dir, SERVICE_PRICES),
        _dim(spark, tables_dir, CHANNEL_SPEND),
        out_dir=new_run_dir(spark, f"{report}_report"),
    )


def overview_report(spark: SparkSession, tables_dir: str, params: SliceParams = DEFAULT) -> DataFrame:
    """The overview report's figures; its datasets are written next to it."""
    return _report(spark, tables_dir, "overview", params)


def sales_report(spark: SparkSession, tables_dir: str, params: SliceParams = DEFAULT) -> DataFrame:
    """The sales report's figures; its datasets are written next to it."""
    return _report(spark, tables_dir, "sales", params)


def marketing_report(spark: SparkSession, tables_dir: str, params: SliceParams = DEFAULT) -> DataFrame:
    """The marketing report's figures; its datasets are written next to it."""
    return _report(spark, tables_dir, "marketing", params)


def advertising_report(spark: SparkSession, tables_dir: str, params: SliceParams = DEFAULT) -> DataFrame:
    """The advertising report's figures; its datasets are written next to it."""
    return _report(spark, tables_dir, "advertising", params)


def executive_report(spark: SparkSession, tables_dir: str, params: SliceParams = DEFAULT) -> DataFrame:
    """The executive report's figures; its datasets are written next to it."""
    return _report(spark, tables_dir, "executive", params)


def alerts(spark: SparkSession, tables_dir: str, params: SliceParams = DEFAULT) -> DataFrame:
    """The threshold alerts that fire for the report parameters."""
    params = _chosen(spark, tables_dir, params)
    return reports.alerts(_both_periods(spark, tables_dir, params), params, _dim(spark, tables_dir, CHANNEL_SPEND))


def kpi_cards(spark: SparkSession, tables_dir: str, params: SliceParams = DEFAULT) -> DataFrame:
    """The KPI cards of all five reports as rows."""
    params = _chosen(spark, tables_dir, params)
    return reports.kpi_cards(_both_periods(spark, tables_dir, params), params, _dim(spark, tables_dir, CHANNEL_SPEND))


def headlines(spark: SparkSession, tables_dir: str, params: SliceParams = DEFAULT) -> DataFrame:
    """A headline and subtitle per report and the range caption."""
    params = _chosen(spark, tables_dir, params)
    return reports.headlines(_both_periods(spark, tables_dir, params), params, _dim(spark, tables_dir, CHANNEL_SPEND))


def target_attainment(spark: SparkSession, tables_dir: str, params: SliceParams = DEFAULT) -> DataFrame:
    """Report targets evaluated: each value, its threshold and whether it is met."""
    params = _chosen(spark, tables_dir, params)
    return reports.target_attainment(_both_periods(spark, tables_dir, params), params, _dim(spark, tables_dir, CHANNEL_SPEND))


# Streams. Each session keeps one sink (and checkpoint) per stream, tables
# folder and parameters; every call runs it with ``availableNow``, which
# processes only the files that arrived since the last call, and returns the
# resulting table. Their folder is fixed by the settings, so a new process
# resumes where the last one stopped. ``trigger`` keeps a stream running on a timer instead.

_sinks: dict[tuple, object] = {}
_sinks_lock = threading.Lock()


def _sink(spark: SparkSession, key: tuple, build):
    full = (spark.sparkContext.applicationId, *key)
    with _sinks_lock:
        if full not in _sinks:
            _sinks[full] = build()
        return _sinks[full]


def _feed(spark: SparkSession, tables_dir: str, n: int = 500):
    from leadlens.streaming.feed_pipeline import FeedPipeline, read_feed_stream

    pipeline = _sink(
        spark,
        ("feed", tables_dir, n),
        lambda: FeedPipeline(spark, _dim(spark, tables_dir, LEAD_OWNERS), stream_dir(spark, "feed_stream", tables_dir, n), n),
    )
    messages = read_feed_stream(spark, tables_dir, f"{FEED_BATCHES}.parquet")
    pipeline.start(messages, f"{pipeline.out_dir}/_checkpoint", {"availableNow": True}).awaitTermination()
    return pipeline


def stream_feed_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows ingested from the live feed: the first snapshot, then every increment."""
    return _feed(spark, tables_dir).ingested()


def revenue_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each month's revenue changed after its end, as late records came through the live feed."""
    messages = read_table(spark, tables_dir, FEED_BATCHES)
    return restatement.revenue_restatement(restatement.first_deliveries(stream_feed_ingest(spark, tables_dir), messages))


def stream_last_n(spark: SparkSession, tables_dir: str, n: int = 500) -> DataFrame:
    """The last N rows to arrive from the feed, kept as a snapshot table."""
    return _feed(spark, tables_dir, n).window()


def stream_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most recently arrived feed row."""
    return _feed(spark, tables_dir).newest()


def stream_status(spark: SparkSession, tables_dir: str, n: int = 500) -> DataFrame:
    """A status row per feed message: rows ingested so far and rows the window keeps."""
    return _feed(spark, tables_dir, n).statuses()


def _log_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    from leadlens.streaming.log_stream import read_log_stream

    return read_log_stream(spark, tables_dir, f"{REQUEST_LOG}.parquet")


def stream_daily_rollup(spark: SparkSession, tables_dir: str, trigger: dict | None = None) -> DataFrame:
    """Totals per day, country, service, channel and sector, kept current from the log stream."""
    from leadlens.streaming.log_stream import DailyRollup

    rollup = _sink(spark, ("rollup", tables_dir), lambda: DailyRollup(spark, stream_dir(spark, "daily_rollup", tables_dir)))
    rollup.start(_log_stream(spark, tables_dir), trigger or {"availableNow": True}).awaitTermination()
    return rollup.current()


def stream_kpi_refresh(
    spark: SparkSession, tables_dir: str, params: SliceParams = DEFAULT, trigger: dict | None = None
) -> DataFrame:
    """The filtered KPI summary kept current from the log stream."""
    params = _chosen(spark, tables_dir, params)
    from leadlens.streaming.log_stream import KpiRefresh

    refresh = _sink(
        spark, ("kpi", tables_dir, params), lambda: KpiRefresh(spark, stream_dir(spark, "kpi_refresh", tables_dir, params), params)
    )
    refresh.start(_log_stream(spark, tables_dir), trigger or {"availableNow": True}).awaitTermination()
    return refresh.current()


def stream_reports(
    spark: SparkSession, tables_dir: str, params: SliceParams = DEFAULT, trigger: dict | None = None
) -> DataFrame:
    """Every report recomputed from the log stream; returns the newest report figures."""
    params = _chosen(spark, tables_dir, params)
    from leadlens.streaming.log_stream import ReportRefresh

    refresh = _sink(
        spark,
        ("reports", tables_dir, params),
        lambda: ReportRefresh(
            spark,
            stream_dir(spark, "report_refresh", tables_dir, params),
            _dim(spark, tables_dir, SERVICE_PRICES),
            _dim(spark, tables_dir, CHANNEL_SPEND),
            params,
        ),
    )
    refresh.start(_log_stream(spark, tables_dir), trigger or {"availableNow": True}).awaitTermination()
    return refresh.current()


# Chart texts.


def chart_labels(spark: SparkSession, tables_dir: str, params: SliceParams = DEFAULT) -> DataFrame:
    """Every value label of the bar charts and forecast figures, as text beside the value."""
    rows = _slice(spark, tables_dir, params)
    path = new_run_dir(spark, "chart_rollup")
    rollup(rows).write.parquet(path)
    return labels.chart_labels(spark.read.parquet(path), rows, _dim(spark, tables_dir, CHANNEL_SPEND))


# Visitors.


def _visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conformed_log(spark, tables_dir, VISIT_LOG)


def visitor_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each visitor's requests in sessions, with landing page, exit page, channel and outcome."""
    return visits.visitor_sessions(_visits(spark, tables_dir))


def cohort_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversion and revenue of leads by the month in which their network was first seen."""
    return visits.cohort_conversion(_visits(spark, tables_dir))


def time_to_contract(spark: SparkSession, tables_dir: str, as_of: dt.datetime = dt.datetime(2027, 1, 1)) -> DataFrame:
    """How long visitors take from their first visit to a contract, per channel that first brought them."""
    return visits.time_to_contract(_visits(spark, tables_dir), as_of)


def channel_attribution(
    spark: SparkSession, tables_dir: str, window: dt.timedelta = dt.timedelta(days=30)
) -> DataFrame:
    """Contract revenue credited to the channels that brought the visitor before, against their spend."""
    return attribution.channel_attribution(_visits(spark, tables_dir), _dim(spark, tables_dir, CHANNEL_SPEND), window)


def lead_scoring(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = dt.datetime(2026, 7, 1)) -> DataFrame:
    """Each later lead's probability of becoming a contract, learned from the leads before the cutoff."""
    return scoring.lead_scoring(_visits(spark, tables_dir), cutoff)
