"""DuckDB fragments that the ``..._SQL`` statements share.

Constants are parenthesised subqueries, and functions give expressions. They spell out every value
and use plain, exact arithmetic, so that they share nothing with the code that they check.
"""

from collections.abc import Callable

LABEL = "upper(trim(currency, ' '))"
KEY = "source_id, currency, rate_date"
RATE_COLUMNS = "buying_rate, central_rate, selling_rate"
YEAR = "year(rate_date)::SMALLINT"
MONTH = "month(rate_date)::INTEGER"
TRADING_DAY = "dayname(rate_date) <> 'Sunday' AND rate_date <= DATE '2022-07-15'"
SNAPSHOT_MONTH = "month(rate_date) = if(year(rate_date) = 2022, 7, 12)"
SPARSE_CURRENCY = "currency IN ('JAPANESE YEN', 'POESO', 'NAIRA')"
LATEST_FIRST = "sent_at DESC, message_id DESC"

CONSISTENT = """(rate_year = year(rate_date)
    AND upper(rtrim(rate_month, ' ')) = upper(monthname(rate_date)))"""

VALID = f"""coalesce(
    rate_date IS NOT NULL AND rate_year IS NOT NULL AND list_count([{RATE_COLUMNS}]) = 3
    AND length(currency) <= 50 AND length(rate_month) <= 50, false)"""

CORRECT_LABEL = f"""CASE
    WHEN {LABEL} IN ('DANISH KRONA', 'DANISH KRONER') THEN 'DANISH KRONE'
    WHEN contains({LABEL}, 'POUND') THEN 'POUND STERLING'
    WHEN contains({LABEL}, 'EURO') THEN 'EURO'
    WHEN contains({LABEL}, 'SDR') THEN 'SDR'
    WHEN contains({LABEL}, 'SWISS') THEN 'SWISS FRANC'
    ELSE {LABEL} END"""


def map_rates(expression: Callable[[str], str], separator: str = ", ") -> str:
    """An expression for each of the three rates."""
    return separator.join(map(expression, RATE_COLUMNS.split(", ")))


def wide(value: str) -> str:
    """A decimal with room for sums and products."""
    return f"({value})::DECIMAL(28,6)"


def to_millionths(value: str) -> str:
    """A decimal as a whole number of millionths."""
    return f"({wide(value)} * 1000000)::HUGEINT"


def mean(value: str) -> str:
    """Aggregate: the mean, cut off toward zero after six decimals."""
    whole = f"sum({to_millionths(value)}) // count({value})"
    return f"(({whole})::DECIMAL(28,0) * 0.000001)::DECIMAL(20,6)"


def quantile(value: str, fraction: float, over: str = "") -> str:
    """Aggregate, or window function ``over`` a window: the exact interpolated quantile."""
    values = f"list_sort(list({wide(value)}) {over})"
    position = f"(1 + {fraction} * (count({value}) {over} - 1))"
    return (
        f"({values}[floor({position})::BIGINT] * (1 - {position} % 1)"
        f" + {values}[ceil({position})::BIGINT] * ({position} % 1))"
    )


def median(value: str) -> str:
    """Aggregate: the exact median with six decimals."""
    return f"{quantile(value, 0.5)}::DECIMAL(20,6)"


def fences(value: str, prefix: str = "", over: str = "") -> str:
    """Aggregates: the ``lower_fence`` and ``upper_fence`` of a value, with prefixed names."""
    q1 = quantile(value, 0.25, over)
    q3 = quantile(value, 0.75, over)
    return f"""(2.5 * {q1} - 1.5 * {q3})::DECIMAL(24,8) AS {prefix}lower_fence,
        (2.5 * {q3} - 1.5 * {q1})::DECIMAL(24,8) AS {prefix}upper_fence"""


def percent(numerator: str, denominator: str) -> str:
    """A fraction as percent text, rounded half away from zero; null for a zero denominator."""
    top = to_millionths(numerator)
    bottom = f"nullif({to_millionths(denominator)}, 0)"
    points = f"((20000 * abs({top}) + abs({bottom})) // (2 * abs({bottom})))"
    sign = f"if({points} > 0 AND sign({top}) <> sign({bottom}), '-', '')"
    return f"({sign} || format('{{:,}}.{{:02d}}%', {points} // 100, ({points} % 100)::INTEGER))"


def first_per_key(rows: str, order: str = "id") -> str:
    """The first of some rows per source, currency and day."""
    return f"(FROM {rows} QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY {order}) = 1)"


def with_normalized_labels(rows: str) -> str:
    """Some rows with the currency trimmed and in upper case."""
    return f"(SELECT * REPLACE ({LABEL} AS currency) FROM {rows})"


def clean_dollar_quotes(rows: str, order: str = "id") -> str:
    """The cleaned dollar quotes among some rows."""
    kept = f"currency = 'US DOLLAR' AND {TRADING_DAY} AND year(rate_date) <> 2001"
    return first_per_key(f"(FROM {with_normalized_labels(rows)} WHERE {kept})", order)


RATES_DISAGREE = "({})".format(
    map_rates(
        lambda rate: f"abs(3 * {wide(rate)} - ({map_rates(wide, ' + ')})) >= 3", " OR "
    )
)


def with_outlier_flags(days: str) -> str:
    """Daily rows with ``RATE_outside`` for each rate, and ``is_outlier``."""
    tests = map_rates(
        lambda rate: f"{rate} NOT BETWEEN {rate}_lower_fence AND {rate}_upper_fence"
        f" AS {rate}_outside"
    )
    return f"""(
        WITH days AS MATERIALIZED (SELECT *, year(rate_date) AS fence_year FROM {days}),
        yearly AS (
            SELECT source_id, currency, fence_year, {map_rates(lambda r: fences(r, f"{r}_"))}
            FROM days GROUP BY ALL)
        SELECT days.* EXCLUDE (fence_year), {tests},
            ({map_rates(lambda rate: f"{rate}_outside", " OR ")}) AND {RATES_DISAGREE} AS is_outlier
        FROM days JOIN yearly USING (source_id, currency, fence_year))"""


def neighbor_mean(rate: str, stand_in: str | None = None) -> str:
    """The rounded mean of a rate in the previous and next row of the series."""
    window = "OVER (PARTITION BY source_id, currency ORDER BY rate_date)"
    before, after = (
        wide(f"coalesce({step}({rate}) {window}, {stand_in or rate})")
        for step in ("lag", "lead")
    )
    return f"round(({before} + {after}) * 0.5, 4)::DECIMAL(18,4)"


def repaired(days: str) -> str:
    """Daily rows after one pass of repair, with ``is_outlier``."""
    return f"""(
        SELECT * EXCLUDE ({map_rates(lambda rate: f"{rate}_outside")})
            REPLACE ({map_rates(lambda r: f"if(is_outlier, {neighbor_mean(r)}, {r}) AS {r}")})
        FROM {with_outlier_flags(days)})"""


def aggregate_monthly(days: str) -> str:
    """The number of rows and the mean rates of each series and month."""
    return f"""(
        SELECT source_id, currency, {YEAR} AS rate_year, {MONTH} AS rate_month,
            count(*) AS observations, {map_rates(lambda rate: f"{mean(rate)} AS avg_{rate}")}
        FROM {days} GROUP BY 1, 2, 3, 4)"""


def year_end_snapshots(days: str) -> str:
    """Each year's closing ``avg_central_rate``, with the ``previous`` one and its year."""
    return f"""(
        SELECT source_id, currency, rate_year, avg_central_rate,
            lag(rate_year) OVER years AS previous_year,
            {wide("lag(avg_central_rate) OVER years")} AS previous
        FROM {aggregate_monthly(f"(FROM {days} WHERE {SNAPSHOT_MONTH})")}
        WINDOW years AS (PARTITION BY source_id, currency ORDER BY rate_year))"""


QUOTES = with_normalized_labels("rate_quotes")
YEARLY_QUOTES = f"(SELECT * REPLACE ({YEAR} AS rate_year) FROM {QUOTES})"
YEARLY_VALUES = (
    f"(UNPIVOT {YEARLY_QUOTES} ON {RATE_COLUMNS} INTO NAME measure VALUE rate)"
)
ALL_DAYS = first_per_key(QUOTES)
TRADING_DAYS = first_per_key(f"(FROM {QUOTES} WHERE {TRADING_DAY})")
DOLLAR_DAYS = clean_dollar_quotes("rate_quotes")
REPAIRED_DOLLAR_DAYS = repaired(DOLLAR_DAYS)
MESSAGES = with_normalized_labels(f"(SELECT DISTINCT * FROM quote_feed WHERE {VALID})")

CENTRAL_FENCES = f"""(
    SELECT source_id, currency, rate_year, {fences("central_rate")}
    FROM {YEARLY_QUOTES} GROUP BY ALL)"""
