"""The yearly layouts of the trip files and how to bring them onto one schema.

Column names, payment codes and their types change between years. Each
``Layout`` records, for one source table, where each study column lives and
what the card code is, so that every vintage is read with its own names and
types and then bound to the common schema by name, never by position.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.functions.draws import trip_uniform
from farelens.sources.tables import read_table

# Common names of the study columns, in the order the studies use them.
STUDY_COLUMNS = ["passenger_count", "trip_distance", "fare_amount", "tip_amount",
                 "total_amount", "payment_type"]

COMMON_TYPES = {
    "passenger_count": "int",
    "trip_distance": "double",
    "fare_amount": "double",
    "tip_amount": "double",
    "total_amount": "double",
}

# Every column that all trip layouts have, by common name.
TRIP_TYPES = {
    "vendor": "string", "pickup_datetime": "timestamp", "dropoff_datetime": "timestamp",
    "passenger_count": "int", "trip_distance": "double", "rate_code": "int", "store_flag": "string",
    "payment_code": "string", "fare_amount": "double", "extra": "double", "mta_tax": "double",
    "tip_amount": "double", "tolls_amount": "double", "total_amount": "double",
}


@dataclass(frozen=True)
class Layout:
    """One source table: its fleet, vintage and where each column lives.

    ``columns`` maps a common column name to the table's own spelling.
    ``vintage`` is a fixed year for single-year files, or ``None`` when the
    table carries a ``vintage`` column. ``card_code`` is the raw payment
    value that means a card trip, in the table's own type. ``file_months``
    gives the first day of the month each vintage's file covers.
    """

    table: str
    fleet: str
    vintage: int | None
    columns: dict[str, str]
    payment: str | None
    card_code: str | int | None
    pickup: str
    file_months: dict[int, dt.date] = field(default_factory=dict)

    def vintage_column(self) -> Column:
        if self.vintage is None:
            return F.col("vintage").cast("int")
        return F.lit(self.vintage).cast("int")

    def source(self, common: str) -> str:
        return self.columns.get(common, common)

    def is_card(self) -> Column:
        """True for the card code exactly (case, spaces and Unicode count), null for null."""
        return F.col(self.payment) == F.lit(self.card_code)

    def common(self, name: str) -> Column:
        """A column of ``TRIP_TYPES`` under its common name; integer codes become decimal digits."""
        return F.col(f"`{self.source(name)}`").cast(TRIP_TYPES[name]).alias(name)

    def payment_code(self) -> Column:
        """The raw payment value as text; integer codes become decimal digits."""
        return F.col(self.payment).cast("string")


_GREEN_2015_NAMES = {
    "passenger_count": "Passenger_count",
    "trip_distance": "Trip_distance",
    "fare_amount": "Fare_amount",
    "tip_amount": "Tip_amount",
    "total_amount": "Total_amount",
    "payment_type": "Payment_type",
    "vendor": "VendorID",
    "pickup_datetime": "lpep_pickup_datetime",
    "dropoff_datetime": "Lpep_dropoff_datetime",
    "rate_code": "RateCodeID",
    "store_flag": "Store_and_fwd_flag",
    "payment_code": "Payment_type",
    "extra": "Extra",
    "mta_tax": "MTA_tax",
    "tolls_amount": "Tolls_amount",
}

_YELLOW_2009_NAMES = {
    "passenger_count": "Passenger_Count",
    "trip_distance": "Trip_Distance",
    "fare_amount": "Fare_Amt",
    "tip_amount": "Tip_Amt",
    "total_amount": "Total_Amt",
    "payment_type": "Payment_Type",
    "vendor": "vendor_name",
    "pickup_datetime": "Trip_Pickup_DateTime",
    "dropoff_datetime": "Trip_Dropoff_DateTime",
    "rate_code": "Rate_Code",
    "store_flag": "store_and_forward",
    "payment_code": "Payment_Type",
    "extra": "surcharge",
    "tolls_amount": "Tolls_Amt",
}

_YELLOW_2011_NAMES = {
    "vendor": "vendor_id",
    "store_flag": "store_and_fwd_flag",
    "payment_code": "payment_type",
    "extra": "surcharge",
}


def _current_names(prefix: str) -> dict[str, str]:
    return {
        "vendor": "VendorID",
        "pickup_datetime": f"{prefix}_pickup_datetime",
        "dropoff_datetime": f"{prefix}_dropoff_datetime",
        "rate_code": "RatecodeID",
        "store_flag": "store_and_fwd_flag",
        "payment_code": "payment_type",
    }


# Card codes per layout: 'CREDIT' in 2009, 'CRD' in 2011, 1 from 2015 on.
YELLOW_2009 = Layout("yellow_2009", "yellow", 2009, _YELLOW_2009_NAMES, "Payment_Type",
                     "CREDIT", "Trip_Pickup_DateTime", {2009: dt.date(2009, 3, 1)})
YELLOW_2011 = Layout("yellow_2011", "yellow", 2011, _YELLOW_2011_NAMES, "payment_type", "CRD",
                     "pickup_datetime", {2011: dt.date(2011, 2, 1)})
YELLOW_CURRENT = Layout("yellow_trips", "yellow", None, _current_names("tpep"), "payment_type", 1,
                        "tpep_pickup_datetime",
                        {2018: dt.date(2018, 3, 1), 2020: dt.date(2020, 5, 1)})
GREEN_2015 = Layout("green_2015", "green", 2015, _GREEN_2015_NAMES, "Payment_type", 1,
                    "lpep_pickup_datetime", {2015: dt.date(2015, 11, 1)})
GREEN_CURRENT = Layout("green_trips", "green", None, _current_names("lpep"), "payment_type", 1,
                       "lpep_pickup_datetime",
                       {2017: dt.date(2017, 4, 1), 2019: dt.date(2019, 6, 1),
                        2020: dt.date(2020, 5, 1)})
FOR_HIRE = Layout("fhv_trips", "fhv", 2019, {}, None, None, "pickup_datetime",
                  {2019: dt.date(2019, 1, 1)})

YELLOW_LAYOUTS = [YELLOW_2009, YELLOW_2011, YELLOW_CURRENT]
GREEN_LAYOUTS = [GREEN_2015, GREEN_CURRENT]
TRIP_LAYOUTS = YELLOW_LAYOUTS + GREEN_LAYOUTS

# The current-layout table of each fleet, which the studies read.
FLEET_TABLES = {"green": "green_trips", "yellow": "yellow_trips"}


def read_layout(spark: SparkSession, root: str, layout: Layout,
                columns: list[str] | None = None, with_payment_code: bool = False,
                with_card_flag: bool = False, with_pickup: bool = False,
                with_fleet: bool = False, draw_seed: int | None = None) -> DataFrame:
    """Read one layout and rename its columns to the common schema.

    ``columns`` are common names among the study columns; ``payment_type``
    keeps the table's own type. ``draw_seed`` adds ``draw``, a uniform value that
    depends on that seed and the trip's times alone. Only the requested columns
    are scanned.
    """
    columns = STUDY_COLUMNS if columns is None else columns
    src = read_table(spark, root, layout.table)
    out = []
    if with_fleet:
        out.append(F.lit(layout.fleet).alias("fleet"))
    out.append(layout.vintage_column().alias("vintage"))
    for name in columns:
        col = F.col(layout.source(name))
        if name in COMMON_TYPES:
            col = col.cast(COMMON_TYPES[name])
        out.append(col.alias(name))
    if with_payment_code:
        out.append(layout.payment_code().alias("payment_code"))
    if with_card_flag:
        out.append(layout.is_card().alias("is_card"))
    if with_pickup:
        out.append(F.col(layout.pickup).alias("pickup"))
    if draw_seed is not None:
        out.append(trip_uniform(draw_seed, layout.source("pickup_datetime"), layout.source("dropoff_datetime")).alias("draw"))
    return src.select(*out)


def harmonize(spark: SparkSession, root: str, layouts: list[Layout], **kwargs) -> DataFrame:
    """Stack several layouts on the common schema, binding columns by name."""
    parts = [read_layout(spark, root, layout, **kwargs) for layout in layouts]
    return reduce(lambda a, b: a.unionByName(b), parts)


def _month_column(layout: Layout, instant) -> Column:
    expr = F.lit(None).cast("timestamp")
    for year, day in layout.file_months.items():
        value = F.timestamp_seconds(F.lit(int(instant(day).timestamp())))
        expr = F.when(layout.vintage_column() == F.lit(year), value).otherwise(expr)
    return expr


def month_start_column(layout: Layout) -> Column:
    """The first instant (UTC) of the month each row's vintage file covers."""
    return _month_column(layout, lambda day: dt.datetime(day.year, day.month, 1, tzinfo=dt.timezone.utc))


def month_end_column(layout: Layout) -> Column:
    """The first instant (UTC) after the month each row's vintage file covers; null for an unknown vintage."""
    return _month_column(layout, lambda day: dt.datetime(day.year + day.month // 12, day.month % 12 + 1, 1, tzinfo=dt.timezone.utc))
