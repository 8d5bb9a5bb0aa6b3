"""Runnable jobs: each takes a session and the folder of raw tables.

The folder holds ``partners``, ``products``, ``users``, ``order_batches`` and
``request_batches`` as Parquet. Jobs that report on marts build and store
the base tables and marts once per session and folder (under the shared
folder named by ``spark.checkpoint.dir``) and then read the stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.operators import profiling as prof
from verdant.operators import rollups as R
from verdant.operators.baskets import thin_unpopular_products as _thin
import datetime as _dt

from verdant.plans import checks, forecast
from verdant.plans import generate as G
from verdant.plans import prepare as P
from verdant.plans import reports as rep
from verdant.plans.marts import MART_NAMES
from verdant.plans.publish import publish
from verdant.plans.warehouse import warehouse_for
from verdant.session import scratch_path
from verdant.sources import csv_tables
from verdant.sources.raw import read_raw_tables, typed_order_batches, typed_request_batches, typed_users
from verdant.sources.tables import TableStore

ANCHOR = rep.DEFAULT_ANCHOR
AS_OF = rep.DEFAULT_AS_OF
CUTOFF = P.DEFAULT_CUTOFF
G_HISTORY = _dt.timedelta(days=735)


def _wh(spark: SparkSession, raw_dir: str, thin: bool = False):
    return warehouse_for(spark, raw_dir, CUTOFF, thin)


def _mart(spark, raw_dir, name):
    return _wh(spark, raw_dir).mart(name)


def _tables(spark, raw_dir, *names: str) -> list[DataFrame]:
    """Several base tables or marts, all of one set."""
    wh = _wh(spark, raw_dir)
    wh.ensure(*names)
    return [wh.base(name) for name in names]


# --- loading --------------------------------------------------------------------


def load_order_batches(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Typed order rows; rows with a partner id that is not a whole number go to quarantine."""
    valid, bad = typed_order_batches(read_raw_tables(spark, raw_dir)["order_batches"])
    store = TableStore(spark, scratch_path(spark, "loads"))
    store.write(bad, "order_batches_quarantine")
    return store.replace(valid, "order_batches")


def load_request_batches(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Typed ticket rows; rows whose rating is not a whole number go to quarantine."""
    valid, bad = typed_request_batches(read_raw_tables(spark, raw_dir)["request_batches"])
    store = TableStore(spark, scratch_path(spark, "loads"))
    store.write(bad, "request_batches_quarantine")
    return store.replace(valid, "request_batches")


def load_users(spark: SparkSession, raw_dir: str) -> DataFrame:
    store = TableStore(spark, scratch_path(spark, "loads"))
    return store.replace(typed_users(read_raw_tables(spark, raw_dir)["users"]), "users")


# --- preparation and marts ---------------------------------------------------------


def prepare_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The orders table with unpopular products thinned (the project's default)."""
    return _wh(spark, raw_dir, thin=True).base("orders")


def prepared_basket_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).base("baskets")


def prepare_support_requests(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).base("support_requests")


def prepare_users(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).base("users")


def thin_unpopular_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Thinned SKU lists of the unthinned prepared orders."""
    thinned = _thin(*_tables(spark, raw_dir, "orders", "products"), P.DEFAULT_SEED)
    return thinned.select("order_id", "ordered_product_skus")


def refresh_marts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).refresh_marts()


def publish_marts(spark: SparkSession, raw_dir: str, targets: dict[str, str] | None = None) -> DataFrame:
    """Rebuild, check and publish marts and rollups to the internal and the demo site's place, by default new folders."""
    targets = targets or {name: scratch_path(spark, f"published-{name}") for name in ("internal", "demo")}
    return publish(_wh(spark, raw_dir), targets, ANCHOR, AS_OF)


def mart_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _mart(spark, raw_dir, "mart_orders")


def mart_orders_no_preagg(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _mart(spark, raw_dir, "mart_orders_no_preagg")


def mart_baskets(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _mart(spark, raw_dir, "mart_baskets")


def mart_support_requests(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _mart(spark, raw_dir, "mart_support_requests")


def mart_users(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _mart(spark, raw_dir, "mart_users")


# --- row-level dimensions ------------------------------------------------------------


def item_margin_tiers(spark, raw_dir):
    return rep.item_margin_tiers(_mart(spark, raw_dir, "mart_baskets"))


def shifted_time_grains(spark, raw_dir):
    return rep.shifted_time_grains(_mart(spark, raw_dir, "mart_orders"), ANCHOR, AS_OF)


def order_date_period_labels(spark, raw_dir):
    return rep.order_date_period_labels(_mart(spark, raw_dir, "mart_orders"), "last 7 days", ANCHOR, AS_OF)


def order_date_custom_period_labels(spark, raw_dir):
    return rep.order_date_custom_period_labels(_mart(spark, raw_dir, "mart_orders"), "2026-12-01", "2026-12-31", ANCHOR, AS_OF)


def future_dated_items(spark, raw_dir):
    return rep.future_dated_items(_mart(spark, raw_dir, "mart_baskets"), AS_OF)


# --- metric reports --------------------------------------------------------------------


def orders_kpis_by_partner(spark, raw_dir):
    return rep.orders_kpis_by_partner(_mart(spark, raw_dir, "mart_orders"))


def orders_by_selected_dimension(spark, raw_dir):
    return rep.orders_by_selected_dimension(_mart(spark, raw_dir, "mart_orders"), "partner_name")


def orders_median_profit_by_partner(spark, raw_dir):
    return rep.orders_median_profit_by_partner(_mart(spark, raw_dir, "mart_orders_no_preagg"))


def approx_median_profit_by_partner(spark, raw_dir):
    return rep.approx_median_profit_by_partner(_mart(spark, raw_dir, "mart_orders"))


def approx_daily_customers(spark, raw_dir):
    return rep.approx_daily_customers(_mart(spark, raw_dir, "mart_orders"), ANCHOR, AS_OF)


def orders_profit_margin_by_referrer(spark, raw_dir):
    return rep.orders_profit_margin_by_referrer(_mart(spark, raw_dir, "mart_orders"))


def baskets_kpis_by_product(spark, raw_dir):
    return rep.baskets_kpis_by_product(_mart(spark, raw_dir, "mart_baskets"))


def support_kpis_by_reason(spark, raw_dir):
    return rep.support_kpis_by_reason(_mart(spark, raw_dir, "mart_support_requests"))


def users_email_quality(spark, raw_dir):
    return rep.users_email_quality(_mart(spark, raw_dir, "mart_users"))


def users_with_order_counts(spark, raw_dir):
    return rep.users_with_order_counts(*_tables(spark, raw_dir, "mart_users", "mart_orders"))


def support_order_revenue_by_reason(spark, raw_dir):
    return rep.support_order_revenue_by_reason(_mart(spark, raw_dir, "mart_support_requests"))


def partner_period_scorecard(spark, raw_dir):
    return rep.partner_period_scorecard(_mart(spark, raw_dir, "mart_orders"), "last 30 days", ANCHOR, AS_OF)


def monthly_revenue_by_partner(spark, raw_dir):
    return rep.monthly_revenue_by_partner(_mart(spark, raw_dir, "mart_orders"), ANCHOR, AS_OF)


def weekly_orders_by_referrer(spark, raw_dir):
    return rep.weekly_orders_by_referrer(_mart(spark, raw_dir, "mart_orders"), ANCHOR, AS_OF)


def hourly_order_profile(spark, raw_dir):
    return rep.hourly_order_profile(_mart(spark, raw_dir, "mart_orders"), ANCHOR, AS_OF)


def sunday_order_share(spark, raw_dir):
    return rep.sunday_order_share(_mart(spark, raw_dir, "mart_orders"), ANCHOR, AS_OF)


def ticket_rate_by_browser(spark, raw_dir):
    return rep.ticket_rate_by_browser(_mart(spark, raw_dir, "mart_support_requests"))


def rating_by_partner_month(spark, raw_dir):
    return rep.rating_by_partner_month(_mart(spark, raw_dir, "mart_support_requests"), ANCHOR, AS_OF)


def signup_cohort_orders(spark, raw_dir):
    return rep.signup_cohort_orders(*_tables(spark, raw_dir, "mart_users", "mart_orders"), ANCHOR, AS_OF)


def report_export_columns(spark, raw_dir):
    return rep.report_export_columns(_mart(spark, raw_dir, "mart_orders"), "https://shop.example/partners?name=")


def custom_period_revenue_by_referrer(spark, raw_dir):
    return rep.custom_period_revenue_by_referrer(_mart(spark, raw_dir, "mart_orders"), "2026-12-01", "2026-12-31", ANCHOR, AS_OF)


def partner_scorecard_with_support(spark, raw_dir):
    return rep.partner_scorecard_with_support(*_tables(spark, raw_dir, "mart_orders", "mart_support_requests"))


def support_drivers(spark, raw_dir):
    return rep.support_drivers(*_tables(spark, raw_dir, "mart_orders", "mart_baskets", "mart_support_requests"))


def forecast_partner_orders(spark, raw_dir):
    """Expected daily orders for four weeks, beside the same forecast for the last four."""
    return forecast.forecast_partner_orders(_mart(spark, raw_dir, "mart_orders"), CUTOFF)


def product_revenue_by_month(spark, raw_dir):
    return rep.product_revenue_by_month(_mart(spark, raw_dir, "mart_baskets"), ANCHOR, AS_OF)


def user_contact_links(spark, raw_dir):
    return rep.user_contact_links(_mart(spark, raw_dir, "mart_users"))


def period_comparison(spark, raw_dir):
    return rep.period_comparison(_mart(spark, raw_dir, "mart_orders"), "last 30 days", ANCHOR, AS_OF)


def sample_orders_exact(spark, raw_dir, n: int = 1000, seed: int = 7):
    cols = ["order_id", "order_date", "partner_name", "basket_total", "profit", "referrer", "user_id", "browser"]
    return prof.sample_exact(_mart(spark, raw_dir, "mart_orders").select(*cols), n, seed, "order_id")


# --- rollups -------------------------------------------------------------------------------


def users_daily_by_browser(spark, raw_dir):
    return _wh(spark, raw_dir).rollup("users_daily_by_browser", ANCHOR, AS_OF)


def support_requests_daily(spark, raw_dir):
    return _wh(spark, raw_dir).rollup("support_requests_daily", ANCHOR, AS_OF)


def orders_partner_daily(spark, raw_dir):
    return _wh(spark, raw_dir).rollup("orders_partner_daily", ANCHOR, AS_OF)


def baskets_product_partner_daily(spark, raw_dir):
    return _wh(spark, raw_dir).rollup("baskets_product_partner_daily", ANCHOR, AS_OF)


def support_monthly_from_rollup(spark, raw_dir):
    wh = _wh(spark, raw_dir)
    wh.ensure("support_requests_daily", "support_requests_daily_users")
    return R.support_monthly_from_rollup(
        wh.rollup("support_requests_daily", ANCHOR, AS_OF), wh.rollup("support_requests_daily_users", ANCHOR, AS_OF)
    )


def orders_monthly_from_rollup(spark, raw_dir):
    """Monthly partner revenue answered from the stored daily orders rollup instead of the mart."""
    return R.orders_monthly_from_rollup(_wh(spark, raw_dir).rollup("orders_partner_daily", ANCHOR, AS_OF))


def baskets_monthly_from_rollup(spark, raw_dir):
    """Monthly basket measures per product and partner answered from the stored daily basket rollup."""
    return R.baskets_monthly_from_rollup(_wh(spark, raw_dir).rollup("baskets_product_partner_daily", ANCHOR, AS_OF))


def weekly_signups_from_rollup(spark, raw_dir):
    return R.weekly_signups_from_rollup(_wh(spark, raw_dir).rollup("users_daily_by_browser", ANCHOR, AS_OF))


def order_value_percentiles(spark, raw_dir):
    """Typical and large order values per partner and month, answered from stored daily sketches."""
    return R.order_value_percentiles(_wh(spark, raw_dir).rollup("order_value_sketches", ANCHOR, AS_OF))


def partner_customer_overlap(spark, raw_dir):
    """Customers whom two partners share in each quarter, answered from stored daily sketches."""
    return R.partner_customer_overlap(_wh(spark, raw_dir).rollup("customer_sketches", ANCHOR, AS_OF))


def refresh_daily_rollups(spark, raw_dir):
    return _wh(spark, raw_dir).refresh_rollups()


# --- profiling and checks ------------------------------------------------------------------


def profile_raw_tables(spark, raw_dir):
    raw = read_raw_tables(spark, raw_dir)
    out = None
    for name in ("partners", "products", "users", "order_batches", "request_batches"):
        part = prof.profile_table(raw[name], name)
        out = part if out is None else out.unionByName(part)
    return out


def referrer_value_counts(spark, raw_dir):
    orders = _mart(spark, raw_dir, "mart_orders").filter(F.col("referrer").isNotNull())
    out = prof.ranked_counts(orders, "referrer", "order_count")
    return out.select(F.col("_key").alias("referrer"), "order_count", "frequency_rank")


def ticketed_order_counts(spark, raw_dir):
    tickets = _mart(spark, raw_dir, "mart_support_requests")
    out = prof.ranked_counts(tickets, "order_id", "ticket_count", tie_break=F.col("_key").cast("long"))
    return out.select(F.col("_key").alias("order_id"), "ticket_count", "frequency_rank")


def basket_combination_counts(spark, raw_dir):
    orders = _wh(spark, raw_dir).base("orders").filter(F.col("ordered_product_skus").isNotNull())
    return orders.groupBy("ordered_product_skus").agg(F.count(F.lit(1)).alias("order_count"))


def feedback_rating_histogram(spark, raw_dir):
    tickets = _wh(spark, raw_dir).base("support_requests")
    return prof.histogram(tickets, "feedback_rating", 10, "ratings")


def orders_per_user_histogram(spark, raw_dir):
    per_user = _mart(spark, raw_dir, "mart_orders").filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    return prof.histogram(per_user, "n", 6, "users")


def basket_size_distribution(spark, raw_dir):
    per_order = _mart(spark, raw_dir, "mart_baskets").groupBy("order_id").agg(F.count("sku").alias("size"))
    return per_order.groupBy("size").agg(F.count(F.lit(1)).alias("orders"))


def date_coverage(spark, raw_dir):
    return checks.date_coverage(read_raw_tables(spark, raw_dir), CUTOFF)


def raw_causality_report(spark, raw_dir):
    return checks.raw_causality_report(read_raw_tables(spark, raw_dir), _wh(spark, raw_dir).base("orders"), CUTOFF)


def trace_raw_orders(spark, raw_dir):
    """Which prepared order every raw order became, or why it was dropped."""
    return checks.trace_raw_orders(read_raw_tables(spark, raw_dir), CUTOFF)


def validate_prepared_tables(spark, raw_dir):
    base = ("orders", "baskets", "support_requests", "users")
    found = dict(zip((*base, *MART_NAMES), _tables(spark, raw_dir, *base, *MART_NAMES)))
    return checks.validate_prepared_tables({n: found[n] for n in base}, {n: found[n] for n in MART_NAMES}, CUTOFF)


# --- CSV interchange -------------------------------------------------------------------------


def _base_tables(spark, raw_dir) -> dict[str, DataFrame]:
    return dict(zip(csv_tables.CSV_TABLES, _tables(spark, raw_dir, *csv_tables.CSV_TABLES)))


def export_base_tables_csv(spark, raw_dir):
    return csv_tables.export_base_tables_csv(_base_tables(spark, raw_dir), scratch_path(spark, "csv"))


def export_orders_in_time_order(spark, raw_dir, folder: str | None = None, rows_per_file: int = 10_000):
    """All orders as CSV files of limited size that a loader can take by name, oldest first."""
    orders, folder = _wh(spark, raw_dir).base("orders"), folder or scratch_path(spark, "orders-in-order")
    return csv_tables.export_csv_in_order(orders, "orders", "order_id", "order_date", folder, rows_per_file)


def load_base_tables_csv(spark, raw_dir):
    tables = _base_tables(spark, raw_dir)
    folder = scratch_path(spark, "csv")
    csv_tables.export_base_tables_csv(tables, folder)
    store = TableStore(spark, scratch_path(spark, "csv-loaded"))
    return csv_tables.load_base_tables_csv(spark, folder, tables, store)



# --- generation ----------------------------------------------------------------------------
# Sizes are parameters. By default they follow the row counts of the given tables, so the volume grows with them.


def generate_catalogues(spark, raw_dir):
    """The product catalogue (partners are written beside it)."""
    raw = read_raw_tables(spark, raw_dir)
    products, partners = G.generate_catalogues(raw["products"], raw["partners"])
    folder = scratch_path(spark, "generated-catalogues")
    partners.write.json(f"{folder}/partners")
    products.write.json(f"{folder}/products")
    return spark.read.schema(products.schema).json(f"{folder}/products")


def generate_users(spark, raw_dir, accounts: int | None = None):
    accounts = accounts or read_raw_tables(spark, raw_dir)["users"].count()
    return G.generate_users(spark, accounts, AS_OF - G_HISTORY, 42)


def generate_orders(spark, raw_dir, orders: int | None = None):
    """One batch of orders, three for each account."""
    orders = orders or read_raw_tables(spark, raw_dir)["order_batches"].count() // 2
    return G.generate_orders(spark, orders, max(2, orders // 3), AS_OF - G_HISTORY, 42)


def generate_support_requests(spark, raw_dir, requests: int | None = None):
    requests = requests or read_raw_tables(spark, raw_dir)["request_batches"].count() // 2
    return G.generate_support_requests(spark, requests, AS_OF - G_HISTORY, 42)


def generate_dataset(spark, raw_dir, scale: float = 0.1):
    """The seven collections at a scale; 1 stands for 50,000 accounts."""
    raw = read_raw_tables(spark, raw_dir)
    return G.generate_dataset(spark, raw["products"], raw["partners"], scale, AS_OF, 42, scratch_path(spark, "generated"))


# --- customers ------------------------------------------------------------------------------


def repeat_buyer_rate_by_referrer(spark, raw_dir):
    return rep.repeat_buyer_rate_by_referrer(_mart(spark, raw_dir, "mart_orders"))


def partner_revenue_share_by_quarter(spark, raw_dir):
    return rep.partner_revenue_share_by_quarter(_mart(spark, raw_dir, "mart_orders"))


def customer_profiles(spark, raw_dir):
    return rep.customer_profiles(*_tables(spark, raw_dir, "mart_users", "mart_orders", "mart_support_requests"))


def customer_retention(spark, raw_dir):
    return rep.customer_retention(_mart(spark, raw_dir, "mart_orders"))


def resolve_shared_accounts(spark, raw_dir):
    return rep.resolve_shared_accounts(P.prepare_users(read_raw_tables(spark, raw_dir)["users"]))


def products_bought_together(spark, raw_dir):
    return rep.products_bought_together(*_tables(spark, raw_dir, "orders", "products"))


# --- streaming ------------------------------------------------------------------------------


def _table_glob(raw_dir: str, name: str) -> str:
    """A glob matching exactly one table file, usable as a streaming source path."""
    return f"{raw_dir.rstrip('/')}/{name[:-1]}[{name[-1]}].parquet"


def stream_orders_partner_daily(spark, raw_dir):
    """Run the orders stream over the order table until it has read everything, then return the result."""
    from verdant.streaming import jobs as S

    raw = read_raw_tables(spark, raw_dir)
    folder = scratch_path(spark, "stream-orders")
    query = S.start_orders_partner_daily(
        spark, _table_glob(raw_dir, "order_batches"), raw["users"], raw["products"], raw["partners"], folder, CUTOFF
    )
    query.awaitTermination()
    return S.orders_partner_daily_result(spark, folder)


def stream_ticket_ingest(spark, raw_dir):
    """Run the ticket stream over the ticket table until it has read everything, then return the typed rows."""
    from verdant.streaming import jobs as S

    folder = scratch_path(spark, "stream-tickets")
    query = S.start_ticket_ingest(spark, _table_glob(raw_dir, "request_batches"), folder)
    query.awaitTermination()
    return S.ingested_tickets(spark, folder)
