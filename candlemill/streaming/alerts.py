"""Alerts for incoming closing prices that deviate from the previous stored close by more than a threshold."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StringType

from candlemill.functions.cleaning import quantize_price
from candlemill.functions.money import change_exceeds_percent
from candlemill.operators.history import get_closes_since
from candlemill.operators.joins import skew_join
from candlemill.schemas import PRICE_TYPE, RAW_BARS_SCHEMA, build_schema
from candlemill.scratch import LatestResultCache, staged
from candlemill.sources.store import Store
from candlemill.sources.table import TableSpec, partition_by_day
from candlemill.streaming.landing import LandingZone

PRICE_ALERT_TABLE = TableSpec(
    "price_alerts",
    build_schema(
        code=StringType(),
        date=DateType(),
        seq=LongType(),
        close=PRICE_TYPE,
        base_close=PRICE_TYPE,
    ),
    ("code", "date"),
    partition_by_day("date"),
)


def extract_incoming_closes(raw_bars: DataFrame) -> DataFrame:
    """Return the distinct positive closes dated the same day as their run, each with its lowest ``seq``."""
    return (
        raw_bars.filter("error IS NULL AND CAST(date AS DATE) = CAST(run_at AS DATE)")
        .withColumns(
            {"date": F.expr("CAST(date AS DATE)"), "close": quantize_price("close")}
        )
        .filter("close > 0")
        .groupBy(*PRICE_ALERT_TABLE.key, "close")
        .agg(F.expr("min(seq) AS seq"))
    )


def price_alerts(
    incoming_closes: DataFrame, stored_closes: DataFrame, threshold_percent: int
) -> DataFrame:
    """Return the first close per instrument and day that is more than ``threshold_percent`` from its baseline.

    ``incoming_closes`` is the output of `extract_incoming_closes`. The baseline is the latest of ``stored_closes``
    before that day. It is looked up once per instrument and day, regardless of the number of intraday updates.
    """
    key_cols = PRICE_ALERT_TABLE.key
    baselines = (
        incoming_closes.select(*key_cols)
        .distinct()
        .join(
            stored_closes.selectExpr("stock_code AS code", "date AS day", "close"),
            "code",
        )
        .filter("day < date")
        .groupBy(*key_cols)
        .agg(F.expr("max_by(close, day) AS base_close"))
    )
    return (
        skew_join(incoming_closes, baselines, key_cols, "inner")
        .filter(change_exceeds_percent(threshold_percent, "close", "base_close"))
        .groupBy(*key_cols)
        .agg(
            F.expr("min(seq) AS seq"),
            F.expr("min_by(close, seq) AS close"),
            F.expr("max(base_close) AS base_close"),
        )
    )


class _RecentClosesCache:
    """Cache of the positive stored closes that can serve as baselines from a given date onward.

    The price table is rescanned only when its files change or a batch needs an earlier start date.
    """

    def __init__(self):
        self._latest = LatestResultCache()
        self._files: list[str] = []
        self._since = date.max
        self._closes: DataFrame | None = None

    def since(self, start_date: date, prices: DataFrame) -> DataFrame:
        files = sorted(prices.inputFiles())
        if self._closes is None or start_date < self._since or files != self._files:
            self._closes = self._latest.keep(
                get_closes_since(prices.filter("close > 0"), start_date)
            )
            self._files, self._since = files, start_date
        return self._closes


def stream_price_alerts(
    store: Store,
    landing: LandingZone,
    prices: DataFrame | None = None,
    threshold_percent: int = 5,
) -> StreamingQuery:
    """Start a stream that maintains at most one alert per instrument and day in `PRICE_ALERT_TABLE`.

    Closes are compared with ``prices``, which defaults to the store's bars as of each micro-batch. A late-arriving
    alert with a lower ``seq`` replaces the existing one.
    """
    table = store.table(PRICE_ALERT_TABLE)
    closes_cache = _RecentClosesCache()
    keep_earliest_rule = F.expr("IF(old IS NULL OR new.seq < old.seq, new, old)")

    def process_batch(raw_bars: DataFrame) -> None:
        with staged(extract_incoming_closes(raw_bars)) as incoming_closes:
            min_date = incoming_closes.agg(F.min("date")).first()[0]
            if min_date:
                stored_closes = closes_cache.since(
                    min_date, store.prices() if prices is None else prices
                )
                table.merge(
                    price_alerts(incoming_closes, stored_closes, threshold_percent),
                    keep_earliest_rule,
                )

    return landing.start(
        landing.read(store.spark, RAW_BARS_SCHEMA),
        store,
        PRICE_ALERT_TABLE.name,
        process_batch,
    )
