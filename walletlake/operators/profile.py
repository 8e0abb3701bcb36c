"""Per-account customer profile features and the fused 23-column profile.

Design: the enriched rows are aggregated once, before any other shuffle, into
(account, month[, product name]) cells carrying conditional sums and counts per cash flow,
revenue, reward, usage and the latest timestamp.  Partial aggregation happens map-side, so
an account holding a large share of all rows is reduced to a few cells before its data
moves.  Every feature is then a second, small aggregate of those cells:

* numbers: group the cells by account (flow totals and monthly means, revenue, this-month
  revenue, reward points, usage);
* products: group the cells by (account, product name) and rank that small table for the
  latest used product and the top three.

The latest month is a scalar subquery over the cells.  Monthly means divide an exact
decimal sum by the number of cells, so absent cells (no row of that flow in a month) do
not count while a cell whose amounts are all NULL counts as 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from walletlake.functions.timeparts import year_month_key
from walletlake.operators.enrich import ENRICHED_CTE, FLOWS
from walletlake.session import materialize as materialize_frame

ACCT = "payer_account_id"
GRAINS = ("month_of_year", "year_month")

PROFILE_COLUMNS = (
    "payer_account_id",
    "total_inflow_amount", "total_outflow_amount", "total_valuechain_amount",
    "monthly_inflow_amount", "monthly_outflow_amount", "monthly_valuechain_amount",
    "total_inflow_count", "total_outflow_count", "total_valuechain_count",
    "monthly_inflow_count", "monthly_outflow_count", "monthly_valuechain_count",
    "latest_used_product", "latest_tran_date",
    "reward_point",
    "monthly_average_lifetime_revenue", "total_revenue",
    "this_month_revenue",
    "product_usage",
    "most_used_product", "second_most_used_product", "third_most_used_product",
)

MONEY = "decimal(38,2)"


def _zero() -> Column:
    return F.lit(0).cast("decimal(18,2)")


def _month_key(grain: str) -> Column:
    if grain == "month_of_year":
        return F.col("monthly")
    if grain == "year_month":
        return year_month_key("last_modified_date")
    raise ValueError(f"grain must be one of {GRAINS}, got {grain!r}")


def _key_of_timestamp(ts: Column, grain: str) -> Column:
    return F.month(ts).cast("int") if grain == "month_of_year" else year_month_key(ts)


def _mean(total: Column, n: Column) -> Column:
    return F.try_divide(total.cast("double"), n.cast("double"))


def _money_sum(value: Column | str) -> Column:
    """Sums of money keep one type, however often stored sums are added up again."""
    return F.sum(value).cast(MONEY)


def profile_cells(enriched: DataFrame, grain: str = "month_of_year",
                  by_product: bool = True) -> DataFrame:
    """Aggregate enriched rows to (account, month_key[, product_name]) cells.

    Rows with a NULL account are kept as their own cells because they still count
    towards the table-wide latest timestamp.
    """
    keys = [F.col(ACCT), _month_key(grain).alias("month_key")]
    if by_product:
        keys.append(F.col("product_name"))
    aggs = [
        F.count(F.lit(1)).alias("rows"),
        F.count("txn_flow").alias("flow_rows"),
        _money_sum(F.coalesce("revenue_amount", _zero())).alias("revenue"),
        _money_sum(F.when(F.col("dates").isNotNull(), F.coalesce("revenue_amount", _zero())))
         .alias("dated_revenue"),
        F.count("dates").alias("dated_rows"),
        F.sum(F.coalesce("reward_point", F.lit(0).cast("bigint"))).alias("reward"),
        F.count("product_id").alias("usage"),
        F.max("dates").alias("max_dates"),
    ]
    for label, stem in FLOWS:
        is_flow = F.col("txn_flow") == F.lit(label)
        aggs += [
            F.count(F.when(is_flow, F.lit(1))).alias(f"{stem}_rows"),
            _money_sum(F.when(is_flow, F.coalesce("amount", _zero()))).alias(f"{stem}_amount"),
            F.count(F.when(is_flow, F.col("amount"))).alias(f"{stem}_count"),
        ]
    return enriched.groupBy(*keys).agg(*aggs)


def _added_up() -> list[Column]:
    """The measures of several cells as those of one."""
    counts = ["rows", "flow_rows", "dated_rows", "reward", "usage"]
    money = ["revenue", "dated_revenue"]
    for _, stem in FLOWS:
        counts += [f"{stem}_rows", f"{stem}_count"]
        money += [f"{stem}_amount"]
    return [*(F.sum(c).alias(c) for c in counts), *(_money_sum(c).alias(c) for c in money),
            F.max("max_dates").alias("max_dates")]


def month_cells(cells: DataFrame) -> DataFrame:
    """Roll product cells up to (account, month_key) cells."""
    return cells.groupBy(ACCT, "month_key").agg(*_added_up())


def merge_cells(cells: DataFrame) -> DataFrame:
    """Combine cells of the same (account, month_key, product_name), e.g. stored cells
    and the cells of newly arrived rows; the result does not depend on arrival order."""
    return cells.groupBy(ACCT, "month_key", "product_name").agg(*_added_up())


def latest_timestamp(cells: DataFrame) -> Column:
    """Scalar subquery: the greatest ``dates`` over all enriched rows (NULLs skipped)."""
    return cells.agg(F.max("max_dates")).scalar()


def account_numbers(mcells: DataFrame, latest_key: Column | None = None) -> DataFrame:
    """Per-account cash-flow, revenue, reward and usage numbers from month cells.

    ``latest_key`` is the month key of the latest timestamp; when given, this-month
    revenue and the number of dated rows in that month are added.
    """
    has_month = F.col("month_key").isNotNull()
    aggs = []
    for _, stem in FLOWS:
        cell_amount = F.when(has_month, F.col(f"{stem}_amount"))
        cell_count = F.when(has_month & (F.col(f"{stem}_rows") > 0), F.col(f"{stem}_count"))
        aggs += [
            F.coalesce(F.sum(cell_amount), F.lit(0)).cast(MONEY).alias(f"total_{stem}_amount"),
            _mean(F.sum(cell_amount), F.count(cell_amount)).alias(f"monthly_{stem}_amount"),
            F.coalesce(F.sum(cell_count), F.lit(0)).cast("bigint").alias(f"total_{stem}_count"),
            _mean(F.sum(cell_count), F.count(cell_count)).alias(f"monthly_{stem}_count"),
        ]
    month_revenue = F.when(has_month, F.col("revenue"))
    aggs += [
        F.count(F.when(has_month & (F.col("flow_rows") > 0), F.lit(1))).alias("flow_cells"),
        F.count(month_revenue).alias("month_groups"),
        _mean(F.sum(month_revenue), F.count(month_revenue)).alias("monthly_average_lifetime_revenue"),
        F.coalesce(F.sum(month_revenue), F.lit(0)).cast(MONEY).alias("total_revenue"),
        F.sum("reward").cast("bigint").alias("reward_point"),
        F.sum("usage").cast("bigint").alias("product_usage"),
    ]
    if latest_key is not None:
        in_latest = F.col("month_key") == latest_key
        aggs += [
            F.coalesce(F.sum(F.when(in_latest, F.col("dated_revenue"))), F.lit(0))
             .cast(MONEY).alias("this_month_revenue"),
            F.coalesce(F.sum(F.when(in_latest, F.col("dated_rows"))), F.lit(0))
             .alias("latest_rows"),
        ]
    return mcells.where(F.col(ACCT).isNotNull()).groupBy(ACCT).agg(*aggs)


def account_product_counts(cells: DataFrame) -> DataFrame:
    """(account, product_name) -> number of enriched rows and latest timestamp.

    NULL names are kept here (they can be an account's latest product) and left out of
    the frequency ranking.
    """
    return (cells.where(F.col(ACCT).isNotNull())
            .groupBy(ACCT, "product_name")
            .agg(F.sum("rows").alias("count"), F.max("max_dates").alias("max_dates")))


def latest_used_product(product_counts: DataFrame) -> DataFrame:
    """Each account's latest timestamp and the product used then.

    Ties on the timestamp go to the smallest name (code point order), NULL names last;
    an account whose timestamps are all NULL gets a NULL date and its smallest name.
    """
    w = Window.partitionBy(ACCT).orderBy(F.col("max_dates").desc_nulls_last(),
                                         F.col("product_name").asc_nulls_last())
    return (product_counts.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1)
            .select(ACCT, F.col("product_name").alias("latest_used_product"),
                    F.col("max_dates").alias("latest_tran_date")))


def product_frequency_ranked(product_counts: DataFrame) -> DataFrame:
    """Named products per account with their 1-based position by count desc, name asc."""
    w = Window.partitionBy(ACCT).orderBy(F.col("count").desc(), F.col("product_name").asc())
    return (product_counts.where(F.col("product_name").isNotNull())
            .select(ACCT, "product_name", F.col("count").cast("bigint").alias("count"))
            .withColumn("position", F.row_number().over(w).cast("int")))


def top_products_wide(product_counts: DataFrame, k: int = 3) -> DataFrame:
    """The k most used product names per account as columns, NULL-padded.

    The ranking window keeps only the first k rows per account before the pivot.
    """
    names = ["most_used_product", "second_most_used_product", "third_most_used_product"]
    if k != 3:
        names = [f"top_{i}_product" for i in range(1, k + 1)]
    ranked = product_frequency_ranked(product_counts).where(F.col("position") <= k)
    return ranked.groupBy(ACCT).agg(
        *[F.max(F.when(F.col("position") == i + 1, F.col("product_name"))).alias(name)
          for i, name in enumerate(names)])


def used_products(product_counts: DataFrame) -> DataFrame:
    """``latest_used_product`` and ``top_products_wide`` of accounts with a named product, from one shuffle."""
    name = F.col("product_name")
    by_date = Window.partitionBy(ACCT).orderBy(F.col("max_dates").desc_nulls_last(), name.asc_nulls_last())
    by_count = Window.partitionBy(ACCT).orderBy(name.isNull(), F.col("count").desc(), name.asc())
    ranked = product_counts.select(ACCT, name, "max_dates", F.row_number().over(by_date).alias("by_date"),
                                   F.row_number().over(by_count).alias("by_count"))
    latest = F.col("by_date") == 1
    return (ranked.where(latest | (F.col("by_count") <= 3)).groupBy(ACCT)
            .agg(F.max(F.when(latest, name)).alias("latest_used_product"), F.max(F.when(latest, F.col("max_dates"))).alias("latest_tran_date"),
                 *(F.max(F.when(F.col("by_count") == i, name)).alias(c) for i, c in enumerate(PROFILE_COLUMNS[-3:], 1)))
            .where("most_used_product IS NOT NULL"))


def nth_used_product(product_counts: DataFrame, n: int = 4) -> DataFrame:
    """The n-th most used product name (1-based) of each account that has at least n."""
    if n < 1:
        raise ValueError("n counts from 1")
    return (product_frequency_ranked(product_counts).where(F.col("position") == n)
            .select(ACCT, "product_name", "count"))


class ProfileParts:
    """The lazily built intermediate frames of the profile over one enriched input."""

    def __init__(self, enriched: DataFrame, grain: str = "month_of_year",
                 materialize: bool = True):
        if grain not in GRAINS:
            raise ValueError(f"grain must be one of {GRAINS}, got {grain!r}")
        self.grain = grain
        self.enriched = enriched
        cells = profile_cells(enriched, grain, by_product=True)
        if materialize:
            # The cells feed three consumers (numbers, product ranks, latest timestamp).
            # Writing them once to the shared checkpoint folder keeps the fact table to a
            # single scan and cuts the lineage, so a lost executor does not rescan it.
            cells = materialize_frame(cells, "profile-cells")
        self._build(cells)

    @classmethod
    def from_cells(cls, cells: DataFrame, grain: str = "month_of_year",
                   latest: Column | None = None) -> "ProfileParts":
        """Parts over cells that were aggregated (and stored) earlier.

        With the cells of some accounts only, ``latest`` is the latest timestamp of all.
        """
        parts = cls.__new__(cls)
        parts.grain = grain
        parts.enriched = None
        parts._build(cells, latest)
        return parts

    def _build(self, cells: DataFrame, latest: Column | None = None) -> None:
        self.cells = cells
        self.month_cells = month_cells(cells)
        self.latest = latest_timestamp(cells) if latest is None else latest
        self.latest_key = _key_of_timestamp(self.latest, self.grain)
        self.numbers = account_numbers(self.month_cells, self.latest_key)
        self.product_counts = account_product_counts(cells)

    def profile(self, keep_inactive: bool = False) -> DataFrame:
        nums = self.numbers.where(F.col("flow_cells") > 0)
        if not keep_inactive:
            nums = nums.where(F.col("latest_rows") > 0)
        return nums.join(used_products(self.product_counts), ACCT).select(*PROFILE_COLUMNS)


def customer_profile(enriched: DataFrame, grain: str = "month_of_year",
                     keep_inactive: bool = False, materialize: bool = True) -> DataFrame:
    """One 23-column profile row per payer account (see the module notes).

    With ``materialize`` the aggregated cells are checkpointed (an eager job); without it
    the result stays fully lazy, for callers such as streaming micro-batches.
    """
    return ProfileParts(enriched, grain, materialize).profile(keep_inactive)


def profile_change(enriched: DataFrame) -> DataFrame:
    """Accounts that entered, left or stayed in the profile since the last month before the latest.

    Months are calendar months.  Both profiles come from one stored set of cells: that of before
    leaves out the cells from the latest month on.  Rows without a date count in neither.
    """
    cells = materialize_frame(profile_cells(enriched, "year_month").where("month_key IS NOT NULL"), "profile-cells")
    latest = _key_of_timestamp(latest_timestamp(cells), "year_month")

    def as_of(cells: DataFrame, when: str) -> DataFrame:
        return ProfileParts.from_cells(cells, "year_month").profile().select(
            ACCT, F.col("this_month_revenue").alias(f"revenue_{when}"), F.col("product_usage").alias(f"usage_{when}"),
            F.col("most_used_product").alias(f"product_{when}"), F.lit(True).alias(f"in_{when}"))

    both = as_of(cells.where(F.col("month_key") < latest), "before").join(as_of(cells, "now"), ACCT, "full")
    status = F.when(F.col("in_before").isNull(), "entered").when(F.col("in_now").isNull(), "left").otherwise("stayed")
    return both.select(ACCT, status.alias("status"), *(f"{c}_{w}" for c in ("revenue", "usage", "product") for w in ("before", "now")))


# ---------------------------------------------------------------------------------------
# Single features, each over the same cells as the profile.

def _numbers_only(enriched: DataFrame, grain: str = "month_of_year",
                  with_latest: bool = False) -> DataFrame:
    cells = profile_cells(enriched, grain, by_product=False)
    if with_latest:                     # they are read twice, the transactions once
        cells = materialize_frame(cells, "month-cells")
    latest_key = _key_of_timestamp(latest_timestamp(cells), grain) if with_latest else None
    return account_numbers(month_cells(cells), latest_key)


def flow_amount_summary(enriched: DataFrame) -> DataFrame:
    return (_numbers_only(enriched).where(F.col("flow_cells") > 0)
            .select(ACCT, *PROFILE_COLUMNS[1:7]))


def flow_count_summary(enriched: DataFrame) -> DataFrame:
    return (_numbers_only(enriched).where(F.col("flow_cells") > 0)
            .select(ACCT, *PROFILE_COLUMNS[7:13]))


def reward_points_total(enriched: DataFrame) -> DataFrame:
    return _numbers_only(enriched).select(ACCT, "reward_point")


def product_usage_count(enriched: DataFrame) -> DataFrame:
    return _numbers_only(enriched).select(ACCT, "product_usage")


def lifetime_revenue(enriched: DataFrame) -> DataFrame:
    return (_numbers_only(enriched).where(F.col("month_groups") > 0)
            .select(ACCT, "monthly_average_lifetime_revenue", "total_revenue"))


def this_month_revenue(enriched: DataFrame) -> DataFrame:
    return (_numbers_only(enriched, with_latest=True).where(F.col("latest_rows") > 0)
            .select(ACCT, "this_month_revenue"))


def _account_month(enriched: DataFrame) -> DataFrame:
    return (month_cells(profile_cells(enriched, by_product=False))
            .where(F.col(ACCT).isNotNull() & F.col("month_key").isNotNull())
            .withColumnRenamed("month_key", "monthly"))


def monthly_flow_amount_pivot(enriched: DataFrame) -> DataFrame:
    """(account, month of year) with the summed amount of each flow as a column."""
    return (_account_month(enriched).where(F.col("flow_rows") > 0)
            .select(ACCT, F.col("monthly").cast("int"),
                    *[F.col(f"{stem}_amount").cast(MONEY).alias(f"{stem}_amount")
                      for _, stem in FLOWS]))


def monthly_flow_count_pivot(enriched: DataFrame) -> DataFrame:
    """(account, month of year) with the count of amounts of each flow as a column."""
    return (_account_month(enriched).where(F.col("flow_rows") > 0)
            .select(ACCT, F.col("monthly").cast("int"),
                    *[F.when(F.col(f"{stem}_rows") > 0, F.col(f"{stem}_count"))
                      .cast("bigint").alias(f"{stem}_count") for _, stem in FLOWS]))


def monthly_revenue(enriched: DataFrame) -> DataFrame:
    return _account_month(enriched).select(
        ACCT, F.col("monthly").cast("int"), F.col("revenue").cast(MONEY).alias("revenue_amount"))


def global_latest_timestamp(enriched: DataFrame) -> DataFrame:
    """One row: the latest ``dates`` over all enriched rows and its month number."""
    return (enriched.agg(F.max("dates").alias("latest_tran_date"))
            .select("latest_tran_date", F.month("latest_tran_date").cast("int").alias("latest_month")))


def product_counts(enriched: DataFrame) -> DataFrame:
    return account_product_counts(
        enriched.groupBy(ACCT, "product_name")
        .agg(F.count(F.lit(1)).alias("rows"), F.max("dates").alias("max_dates")))


def product_frequency(enriched: DataFrame) -> DataFrame:
    return (product_counts(enriched).where(F.col("product_name").isNotNull())
            .select(ACCT, "product_name", F.col("count").cast("bigint")))


# ---------------------------------------------------------------------------------------
# Reference statements for DuckDB, written straight from the definitions (one aggregate
# per feature, joined on the account), independent of the fused plan above.

def _profile_ctes(grain: str) -> str:
    month = ("monthly" if grain == "month_of_year"
             else "CAST(year(last_modified_date) * 100 + month(last_modified_date) AS INTEGER)")
    latest = ("month(e.dates) = month(L.l)" if grain == "month_of_year"
              else "year(e.dates) = year(L.l) AND month(e.dates) = month(L.l)")
    flow_cols = []
    count_cols = []
    for label, stem in FLOWS:
        flt = f"FILTER (WHERE txn_flow = '{label}')"
        flow_cols.append(
            f"CAST(COALESCE(SUM(amt) {flt}, 0) AS DECIMAL(38,2)) AS total_{stem}_amount")
        count_cols.append(f"CAST(COALESCE(SUM(cnt) {flt}, 0) AS BIGINT) AS total_{stem}_count")
    for label, stem in FLOWS:
        flt = f"FILTER (WHERE txn_flow = '{label}')"
        flow_cols.append(
            f"CAST(SUM(amt) {flt} AS DOUBLE) / NULLIF(COUNT(*) {flt}, 0) AS monthly_{stem}_amount")
        count_cols.append(
            f"CAST(SUM(cnt) {flt} AS DOUBLE) / NULLIF(COUNT(*) {flt}, 0) AS monthly_{stem}_count")
    return f"""{ENRICHED_CTE},
e AS (SELECT *, {month} AS mkey FROM enriched WHERE payer_account_id IS NOT NULL),
cells AS (
  SELECT payer_account_id, mkey, txn_flow, SUM(COALESCE(amount, 0)) AS amt, COUNT(amount) AS cnt
  FROM e WHERE mkey IS NOT NULL AND txn_flow IS NOT NULL GROUP BY 1, 2, 3),
fa AS (SELECT payer_account_id, {", ".join(flow_cols)} FROM cells GROUP BY 1),
fc AS (SELECT payer_account_id, {", ".join(count_cols)} FROM cells GROUP BY 1),
lu AS (
  SELECT payer_account_id, product_name AS latest_used_product, dates AS latest_tran_date
  FROM (SELECT payer_account_id, product_name, dates,
               row_number() OVER (PARTITION BY payer_account_id
                                  ORDER BY dates DESC NULLS LAST, product_name ASC NULLS LAST) AS rn
        FROM e) WHERE rn = 1),
rp AS (SELECT payer_account_id, CAST(SUM(COALESCE(reward_point, 0)) AS BIGINT) AS reward_point
       FROM e GROUP BY 1),
mr AS (SELECT payer_account_id, mkey, SUM(COALESCE(revenue_amount, 0)) AS rev
       FROM e WHERE mkey IS NOT NULL GROUP BY 1, 2),
lr AS (SELECT payer_account_id,
              CAST(SUM(rev) AS DOUBLE) / COUNT(*) AS monthly_average_lifetime_revenue,
              CAST(SUM(rev) AS DECIMAL(38,2)) AS total_revenue
       FROM mr GROUP BY 1),
L AS (SELECT max(dates) AS l FROM enriched),
tm AS (SELECT e.payer_account_id,
              CAST(SUM(COALESCE(e.revenue_amount, 0)) AS DECIMAL(38,2)) AS this_month_revenue
       FROM e, L WHERE e.dates IS NOT NULL AND {latest} GROUP BY 1),
pu AS (SELECT payer_account_id, COUNT(product_id) AS product_usage FROM e GROUP BY 1),
pf AS (SELECT payer_account_id, product_name, COUNT(*) AS count
       FROM e WHERE product_name IS NOT NULL GROUP BY 1, 2),
rk AS (SELECT *, CAST(row_number() OVER (PARTITION BY payer_account_id
                                         ORDER BY count DESC, product_name ASC) AS INTEGER) AS position
       FROM pf),
tp AS (SELECT payer_account_id,
              max(product_name) FILTER (WHERE position = 1) AS most_used_product,
              max(product_name) FILTER (WHERE position = 2) AS second_most_used_product,
              max(product_name) FILTER (WHERE position = 3) AS third_most_used_product
       FROM rk GROUP BY 1)
"""


def _profile_sql(grain: str, keep_inactive: bool = False) -> str:
    cols = ", ".join(c if c != "this_month_revenue" else
                     ("CAST(COALESCE(tm.this_month_revenue, 0) AS DECIMAL(38,2)) AS this_month_revenue"
                      if keep_inactive else "this_month_revenue")
                     for c in PROFILE_COLUMNS)
    tm_join = "LEFT JOIN tm USING (payer_account_id)" if keep_inactive else "JOIN tm USING (payer_account_id)"
    return (f"WITH {_profile_ctes(grain)}SELECT {cols}\nFROM fa JOIN fc USING (payer_account_id) "
            f"JOIN lu USING (payer_account_id) JOIN rp USING (payer_account_id) "
            f"JOIN lr USING (payer_account_id) {tm_join} JOIN pu USING (payer_account_id) "
            f"JOIN tp USING (payer_account_id)")


CUSTOMER_PROFILE_SQL = _profile_sql("month_of_year")
CUSTOMER_PROFILE_YEAR_MONTH_SQL = _profile_sql("year_month")
# The profile over transactions with a date only, as merging month by month gives it.
CUSTOMER_PROFILE_DATED_SQL = CUSTOMER_PROFILE_SQL.replace(
    "FROM rw_transaction_data t", "FROM (SELECT * FROM rw_transaction_data WHERE last_modified_date IS NOT NULL) t")
CUSTOMER_PROFILE_KEEP_INACTIVE_SQL = _profile_sql("month_of_year", keep_inactive=True)

_YEAR_MONTH_OF = CUSTOMER_PROFILE_YEAR_MONTH_SQL.replace(
    "FROM rw_transaction_data t", "FROM (SELECT * FROM rw_transaction_data WHERE {rows}) t")
_BEFORE = ("last_modified_date < (SELECT date_trunc('month', max(dates)) FROM (WITH " + ENRICHED_CTE + " SELECT dates FROM enriched))")
PROFILE_MONTH_CHANGE_SQL = f"""
SELECT payer_account_id,
       CASE WHEN b.product_usage IS NULL THEN 'entered' WHEN n.product_usage IS NULL THEN 'left' ELSE 'stayed' END AS status,
       b.this_month_revenue AS revenue_before, n.this_month_revenue AS revenue_now, b.product_usage AS usage_before,
       n.product_usage AS usage_now, b.most_used_product AS product_before, n.most_used_product AS product_now
FROM ({_YEAR_MONTH_OF.replace("{rows}", _BEFORE)}) b
FULL JOIN ({_YEAR_MONTH_OF.replace("{rows}", "last_modified_date IS NOT NULL")}) n USING (payer_account_id)
"""

_FEATURE_CTES = "WITH " + _profile_ctes("month_of_year")
FLOW_AMOUNT_SUMMARY_SQL = _FEATURE_CTES + "SELECT * FROM fa"
FLOW_COUNT_SUMMARY_SQL = _FEATURE_CTES + "SELECT * FROM fc"
LATEST_USED_PRODUCT_SQL = _FEATURE_CTES + "SELECT * FROM lu"
REWARD_POINTS_TOTAL_SQL = _FEATURE_CTES + "SELECT * FROM rp"
LIFETIME_REVENUE_SQL = _FEATURE_CTES + "SELECT * FROM lr"
THIS_MONTH_REVENUE_SQL = _FEATURE_CTES + "SELECT * FROM tm"
PRODUCT_USAGE_COUNT_SQL = _FEATURE_CTES + "SELECT * FROM pu"
PRODUCT_FREQUENCY_SQL = _FEATURE_CTES + "SELECT * FROM pf"
PRODUCT_FREQUENCY_RANKED_SQL = _FEATURE_CTES + "SELECT * FROM rk"
TOP_PRODUCTS_WIDE_SQL = _FEATURE_CTES + "SELECT * FROM tp"
NTH_USED_PRODUCT_SQL = (_FEATURE_CTES
                        + "SELECT payer_account_id, product_name, count FROM rk WHERE position = 4")
MONTHLY_REVENUE_SQL = (_FEATURE_CTES + "SELECT payer_account_id, CAST(mkey AS INTEGER) AS monthly, "
                       "CAST(rev AS DECIMAL(38,2)) AS revenue_amount FROM mr")
GLOBAL_LATEST_TIMESTAMP_SQL = ("WITH " + ENRICHED_CTE + "SELECT max(dates) AS latest_tran_date, "
                               "CAST(month(max(dates)) AS INTEGER) AS latest_month FROM enriched")


def _pivot_sql(value: str, kind: str) -> str:
    cols = []
    for label, stem in FLOWS:
        flt = f"FILTER (WHERE txn_flow = '{label}')"
        if kind == "amount":
            cols.append(f"CAST(SUM(COALESCE(amount, 0)) {flt} AS DECIMAL(38,2)) AS {stem}_amount")
        else:
            cols.append(f"CASE WHEN COUNT(*) {flt} > 0 THEN COUNT(amount) {flt} END AS {stem}_count")
    return ("WITH " + ENRICHED_CTE + "SELECT payer_account_id, monthly, " + ", ".join(cols)
            + " FROM enriched WHERE payer_account_id IS NOT NULL AND monthly IS NOT NULL "
              "GROUP BY 1, 2 HAVING COUNT(txn_flow) > 0")


MONTHLY_FLOW_AMOUNT_PIVOT_SQL = _pivot_sql("amount", "amount")
MONTHLY_FLOW_COUNT_PIVOT_SQL = _pivot_sql("amount", "count")
