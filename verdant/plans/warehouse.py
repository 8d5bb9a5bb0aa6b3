"""A warehouse: raw collections in, stored base tables and marts out.

Base tables and marts are written once per warehouse and read back from
storage, which cuts the lineage of the renumbering steps and lets every
report read stored marts, as a reporting layer over materialised tables does.
A table is made when it is first asked for, with no others than those it is
made from.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.functions.calendar import as_datetime, ntz, shift_seconds
from verdant.operators import rollups as R
from verdant.operators.skew import hot_keys
from verdant.plans import marts as M
from verdant.plans import prepare as P
from verdant.session import fit_shuffles, scratch_path
from verdant.sources.raw import read_raw_tables
from verdant.sources.tables import SetDraft, TableSet, TableStore

BASE_TABLES = ("users", "orders", "baskets", "support_requests", "products", "partners")
ROLLUP_NAMES = ("users_daily_by_browser", "support_requests_daily", "orders_partner_daily", "baskets_product_partner_daily")

# How each daily rollup is made, and from which mart.
ROLLUPS = {
    "users_daily_by_browser": (R.users_daily_by_browser, "mart_users"),
    "support_requests_daily": (R.support_requests_daily, "mart_support_requests"),
    "support_requests_daily_users": (R.support_daily_user_bitmaps, "mart_support_requests"),
    "orders_partner_daily": (R.orders_partner_daily, "mart_orders"),
    "baskets_product_partner_daily": (R.baskets_product_partner_daily, "mart_baskets"),
    "order_value_sketches": (R.order_value_sketches, "mart_orders"),
    "customer_sketches": (R.customer_sketches, "mart_orders"),
}

# In the set of a thinning warehouse, the version of the unthinned orders that it is made from.
_SOURCE = "unthinned_orders"
# In every set, the cut-off that its tables reach, and the state of the raw files that they are made from.
_REACHED = "cutoff"
_RAW_STATE = "raw_files"

# What each table is made from, besides raw collections; base tables need those.
_SOURCES = {
    "hot_users": (),
    "users": (),
    "products": (),
    "partners": (),
    "orders": ("hot_users",),
    "baskets": ("orders",),
    "support_requests": ("orders",),
    "mart_orders": ("orders", "users", "partners", "hot_users"),
    "mart_orders_no_preagg": ("mart_orders",),
    "mart_baskets": ("orders", "products", "partners"),
    "mart_support_requests": ("support_requests", "orders", "partners", "users", "hot_users"),
    "mart_users": ("users",),
} | {name: (source,) for name, (_, source) in ROLLUPS.items()}

# Marts that grow by whole days, each with its time column.
_DATED = {
    "mart_orders": "order_date",
    "mart_baskets": "order_date",
    "mart_support_requests": "request_date",
}


class Warehouse:
    """Prepared tables, marts and rollups for one raw folder and one set of preparation settings.

    All of them are committed as one set, so no reader ever meets tables made from different raw data.
    """

    def __init__(
        self,
        spark: SparkSession,
        raw_folder: str,
        store_root: str,
        cutoff=P.DEFAULT_CUTOFF,
        thin: bool = False,
        seed: int = P.DEFAULT_SEED,
        unthinned: "Warehouse | None" = None,
        read_raw: Callable[[SparkSession, str], dict[str, DataFrame]] = read_raw_tables,
    ):
        self.unthinned = unthinned
        self._read_raw = read_raw
        self.spark = spark
        self.raw_folder = raw_folder
        self.store = TableStore(spark, store_root)
        self.tables = TableSet(self.store)
        self.cutoff = as_datetime(cutoff)
        self.thin = thin
        self.seed = seed
        self._lock = threading.RLock()
        self._fitted = False

    @property
    def raw(self) -> dict[str, DataFrame]:
        return self._read_raw(self.spark, self.raw_folder)

    @property
    def reached(self) -> dt.datetime:
        """The cut-off that the stored tables reach: the given one, or a later one that they were advanced to."""
        stored = self.version(_REACHED)
        return max(self.cutoff, dt.datetime.fromisoformat(stored)) if stored else self.cutoff

    @property
    def _follows(self) -> "Warehouse | None":
        """The unthinned warehouse whose numbering and other tables a thinning one shares."""
        return self.unthinned if self.thin else None

    def _shared(self, name: str) -> bool:
        """Whether a thinning warehouse takes this table from its unthinned sibling."""
        return self._follows is not None and name in (*BASE_TABLES, "hot_users") and name not in ("orders", "baskets")

    def _lacking(self, names: tuple[str, ...], stored: dict) -> list[str]:
        """The tables to make for ``names``, each after those it is made from."""
        found: list[str] = []
        for name in names:
            if name not in stored and not self._shared(name):
                sources = () if self._follows and name == "orders" else _SOURCES[name]
                found += [n for n in (*self._lacking(sources, stored), name) if n not in found]
        return found

    def _raw_files(self) -> list[tuple[str, int, int]]:
        """The raw files' places, sizes and times."""
        files = sorted({path for table in self.raw.values() for path in table.inputFiles()})
        return [self.store.file_state(path) for path in files]

    def _raw_state(self) -> str:
        """A digest of the raw files, which changes with the raw data."""
        return hashlib.sha256(repr(self._raw_files()).encode()).hexdigest()

    def _fit_shuffles(self) -> None:
        """Make shuffles wide enough for this warehouse's tables, once."""
        if not self._fitted:
            fit_shuffles(self.spark, sum(size for _, size, _ in self._raw_files()))
            self._fitted = True

    def _draft(self) -> SetDraft:
        """A new set, to be made from the raw collections as they are now."""
        reached, draft = self.reached, self.tables.draft()
        if self._follows:
            draft.versions[_SOURCE] = self._follows.version("orders")
        else:
            draft.versions |= {_REACHED: reached.isoformat(), _RAW_STATE: self._raw_state()}
        return draft

    def _add(self, draft: SetDraft, *names: str) -> None:
        """Make the tables that a draft lacks, with those they are made from.

        A thinning warehouse with an unthinned sibling makes only orders and
        baskets: it thins and reprices the sibling's renumbered orders (a
        row-by-row rewrite) and shares every other base table with it.
        """
        raw = self.raw
        cutoff = dt.datetime.fromisoformat(draft.versions.get(_REACHED, self.cutoff.isoformat()))

        def t(name: str) -> DataFrame:
            return self._follows.base(name) if self._shared(name) else draft.read(name)

        def baskets() -> DataFrame:
            # The mart numbers the same items; taking them from there saves sorting all orders once more.
            return M.items_of(draft.read("mart_baskets")) if "mart_baskets" in draft.versions else P.basket_items(t("orders"), raw["products"])

        def orders() -> DataFrame:
            if self._follows:
                return P.finish_orders(self._follows.base("orders"), raw["products"], raw["partners"], True, self.seed)
            return P.prepare_orders(raw["order_batches"], raw["users"], raw["products"], raw["partners"], cutoff, self.thin, self.seed, t("hot_users"))

        # Sorting marts by time inside each file lets date filters skip row groups by their min/max statistics. Basket
        # items come in the order of their order's id, which follows time.
        recipes = {
            # The busy accounts, found once from the raw orders and shared by every join to users.
            "hot_users": lambda: hot_keys(raw["order_batches"], "user_id"),
            "orders": orders,
            "users": lambda: P.prepare_users(raw["users"]),
            "products": lambda: P.prepare_products(raw["products"]),
            "partners": lambda: P.prepare_partners(raw["partners"]),
            "baskets": baskets,
            "support_requests": lambda: P.prepare_support_requests(raw["request_batches"], t("orders"), cutoff),
            "mart_orders": lambda: M.mart_orders(t("orders"), t("users"), t("partners"), t("hot_users")).sortWithinPartitions("order_date"),
            "mart_orders_no_preagg": lambda: M.mart_orders_no_preagg(t("mart_orders")),
            "mart_baskets": lambda: M.mart_baskets(t("orders"), t("products"), t("partners")),
            "mart_support_requests": lambda: M.mart_support_requests(
                t("support_requests"), t("orders"), t("partners"), t("users"), t("hot_users")
            ).sortWithinPartitions("request_date"),
            "mart_users": lambda: M.mart_users(t("users")),
        }
        for name in self._lacking(tuple(sorted(names, key="baskets".__eq__)), draft.versions):
            if name in ROLLUPS:
                build, source = ROLLUPS[name]
                draft.write(build(t(source), self.cutoff, self.cutoff), name)
            else:
                draft.write(recipes[name](), name)

    def ensure(self, *names: str) -> None:
        """Add tables to the current set unless it has them.

        When a base table is missing and the raw files have changed since the set was begun, a new set is begun, so
        that no set mixes old and new raw data. Another run's newer set is looked at again.
        """
        with self._lock:
            self._fit_shuffles()
            if self._follows:
                self._follows.ensure("orders", *(n for n in ("users", "products", "partners", "hot_users") if set(names) & set(M.MART_NAMES)))
            while True:
                stored = self.tables.versions()
                if self._follows and stored.get(_SOURCE) != self._follows.version("orders"):
                    stored = {}
                lacking = self._lacking(names, stored)
                if not lacking:
                    return
                from_raw = not self._follows and not set(lacking).isdisjoint((*BASE_TABLES, "hot_users"))
                keep = bool(stored) and not (from_raw and stored.get(_RAW_STATE) != self._raw_state())
                draft = self.tables.draft(keep=True) if keep else self._draft()
                self._add(draft, *names)
                draft.commit()

    def version(self, name: str) -> str:
        """The version of a table in the current set, '' without one."""
        return self.tables.versions().get(name, "")

    def base(self, name: str) -> DataFrame:
        if self._shared(name):
            return self._follows.base(name)
        self.ensure(name)
        return self.tables.read(name)

    def mart(self, name: str) -> DataFrame:
        self.ensure(name)
        return self.tables.read(name)

    def rollup(self, name: str, anchor, as_of) -> DataFrame:
        """A daily rollup on the calendar shifted from ``anchor`` to ``as_of``.

        Rollups are stored by the day as it was. Whole days are added on reading, so a new ``as_of`` rebuilds nothing.
        A shift by a part of a day moves rows between days, so that the mart is read instead.
        """
        days, rest = divmod(shift_seconds(anchor, as_of), 86_400)
        build, source = ROLLUPS[name]
        if rest:
            return build(self.mart(source), anchor, as_of)
        self.ensure(name)
        return self.tables.read(name).withColumn("day", F.date_add("day", days))

    def refresh(self, rollups: bool = False) -> None:
        """Make everything anew from the raw collections and commit it as one set.

        Until then, and when the run stops, readers keep the previous set. A rerun leaves the same tables.
        """
        with self._lock:
            self._fit_shuffles()
            if self._follows:
                self._follows.refresh()
            draft = self._draft()
            self._add(draft, *BASE_TABLES, *M.MART_NAMES, *(ROLLUPS if rollups else ()))
            draft.commit()

    def advance(self, cutoff) -> DataFrame:
        """Carry the stored tables forward to a later cut-off by adding the rows of the new days only.

        Numbering follows time, so new orders, items and tickets continue it and earlier rows stay as they are. Each
        table gains one part; all parts are committed together, so readers see the new days everywhere or nowhere, and
        a run that stopped is simply run again. Both cut-offs must be midnights, because rollups hold whole days. Raw
        rows dated before the stored cut-off that arrive late need a :meth:`refresh`, which also joins the parts.

        One row per mart or rollup and day that gained rows, with their number (``rows_added``).
        """
        if self.thin:
            raise ValueError("thinned tables follow the unthinned ones: advance those")
        cutoff = as_datetime(cutoff)
        with self._lock:
            committed = False
            while not committed:
                self.ensure(*BASE_TABLES, *M.MART_NAMES)
                since = self.reached
                if since >= cutoff:
                    return self.spark.createDataFrame([], "table_name string, day date, rows_added bigint")
                if since.time() != dt.time() or cutoff.time() != dt.time():
                    raise ValueError(f"tables can't be advanced from {since} to {cutoff}: both must be midnights")
                draft = self.tables.draft(keep=True)
                added = self._add_days(draft, since, cutoff)
                committed = draft.commit()
        out = None
        for name, (rows, day) in added.items():
            part = rows.groupBy(F.to_date(day).alias("day")).agg(F.count(F.lit(1)).alias("rows_added"))
            part = part.select(F.lit(name).alias("table_name"), "day", "rows_added")
            out = part if out is None else out.unionByName(part)
        return out

    def _add_days(self, draft: SetDraft, since: dt.datetime, cutoff: dt.datetime) -> dict[str, tuple[DataFrame, str]]:
        """Append the days from ``since`` to ``cutoff`` to all tables; the new rows of marts and rollups with their time column."""
        raw, hot = self.raw, draft.read("hot_users")
        draft.versions |= {_REACHED: cutoff.isoformat(), _RAW_STATE: self._raw_state()}
        stored = {name: draft.read(name).count() for name in ("orders", "baskets", "support_requests")}

        def later(name: str, column: str) -> DataFrame:
            return raw[name].filter(F.col(column) >= ntz(since))

        def continued(df: DataFrame, column: str, after: str) -> DataFrame:
            return df.withColumn(column, (F.col(column).cast("long") + stored[after]).cast(df.schema[column].dataType))

        draft.write(P.prepare_products(raw["products"]), "products")
        draft.write(P.prepare_partners(raw["partners"]), "partners")
        accounts = P.prepare_users(raw["users"]).join(draft.read("users").select("user_id"), "user_id", "left_anti")
        draft.append(M.mart_users(draft.append(accounts, "users")), "mart_users")
        draft.versions.pop("users_daily_by_browser", None)  # new accounts may have any sign-up day; made anew when read

        orders = P.prepare_orders(later("order_batches", "order_date"), raw["users"], raw["products"], raw["partners"], cutoff, False, self.seed, hot)
        orders = draft.append(continued(orders, "order_id", "orders"), "orders")
        draft.append(continued(P.basket_items(orders, raw["products"]), "basket_item_id", "baskets"), "baskets")
        tickets = P.prepare_support_requests(later("request_batches", "request_date"), draft.read("orders"), cutoff)
        tickets = draft.append(continued(tickets, "request_id", "support_requests"), "support_requests")

        users, products, partners = draft.read("users"), draft.read("products"), draft.read("partners")
        marts = {
            "mart_orders": M.mart_orders(orders, users, partners, hot),
            "mart_baskets": continued(M.mart_baskets(orders, products, partners), "item_id", "baskets"),
            "mart_support_requests": M.mart_support_requests(tickets, draft.read("orders"), partners, users, hot),
        }
        added = {name: (draft.append(mart.sortWithinPartitions(_DATED[name]), name), _DATED[name]) for name, mart in marts.items()}
        draft.append(M.mart_orders_no_preagg(added["mart_orders"][0]), "mart_orders_no_preagg")
        for name, (build, source) in ROLLUPS.items():
            if name in draft.versions and source in added:
                rows = draft.append(build(added[source][0], since, since), name)
                if name in ROLLUP_NAMES:
                    added[name] = (rows, "day")
        return added

    def refresh_marts(self) -> DataFrame:
        """Rebuild the base tables and marts; one row per mart with its stored row count."""
        self.refresh()
        return row_counts({name: self.tables.read(name) for name in M.MART_NAMES}, "mart")

    def refresh_rollups(self) -> DataFrame:
        """Rebuild the daily rollups from the current marts; one row per rollup with its stored group count."""
        with self._lock:
            committed = False
            while not committed:
                self.ensure(*(source for _, source in ROLLUPS.values()))
                draft = self.tables.draft(keep=True)
                for name in ROLLUPS:
                    draft.versions.pop(name, None)
                self._add(draft, *ROLLUPS)
                committed = draft.commit()
        return row_counts({name: self.tables.read(name) for name in ROLLUP_NAMES}, "rollup_name")


def row_counts(tables: dict[str, DataFrame], label: str) -> DataFrame:
    """One row per table with its row count, computed by Spark."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias(label), "row_count") for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


_OPEN: dict[tuple, Warehouse] = {}
_OPEN_LOCK = threading.Lock()


def warehouse_for(
    spark: SparkSession, raw_folder: str, cutoff=P.DEFAULT_CUTOFF, thin: bool = False, seed: int = P.DEFAULT_SEED
) -> Warehouse:
    """The warehouse for a raw folder and settings.

    Its tables lie in the folder that the setting ``spark.verdant.warehouse.dir`` names, where later sessions find
    them, or else in a new one under the shared folder, for this session alone.
    """
    key = (id(spark), spark.sparkContext.applicationId, raw_folder.rstrip("/"), as_datetime(cutoff), thin, seed)
    sibling = warehouse_for(spark, raw_folder, cutoff, False, seed) if thin else None
    with _OPEN_LOCK:
        if key not in _OPEN:
            named = spark.conf.get("spark.verdant.warehouse.dir", None)
            settings = hashlib.sha256(repr(key[2:]).encode()).hexdigest()[:16]
            folder = f"{named.rstrip('/')}/{settings}" if named else scratch_path(spark, "warehouse")
            _OPEN[key] = Warehouse(spark, raw_folder, folder, cutoff, thin, seed, sibling)
        return _OPEN[key]


def as_of_default() -> dt.datetime:
    return dt.datetime(2027, 1, 8)
