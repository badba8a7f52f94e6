"""Declared table contracts and the Parquet reader that enforces them.

Each raw table is one Parquet dataset ``<root>/<name>.parquet``. The reader
applies the declared schema, so reports see stable names and types, and
Spark prunes columns and pushes filters into the scan as usual. Frames that
come from elsewhere are conformed (selected and cast) to the same schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType, _parse_datatype_string

_MONEY = "decimal(18,2)"
_TS = "timestamp_ntz"

SCHEMAS: dict[str, str] = {
    "products": f"product_id bigint, code_x string, description string, abc_class string, "
    f"catalog_code string, purpose_id bigint, available bigint, list_price {_MONEY}",
    "sales_orders": f"order_id bigint, store_id bigint, created_at {_TS}, picked_at {_TS}, "
    "operation_id bigint, operation_kind string, status string",
    "sales_order_items": f"order_id bigint, store_id bigint, product_id bigint, quantity {_MONEY}, "
    f"unit_price {_MONEY}",
    "purchase_order_lines": "purchase_order_id bigint, store_id bigint, order_id bigint, "
    f"order_store_id bigint, product_id bigint, quantity {_MONEY}, resale_price {_MONEY}",
    "trips": f"trip_id bigint, store_id bigint, created_at {_TS}, departed_at {_TS}, returned_at {_TS}, "
    "odometer_out bigint, odometer_in bigint, route_meters bigint, route_seconds bigint, "
    "courier_id bigint, courier_name string, vehicle_id bigint, status string",
    "stops": f"trip_id bigint, store_id bigint, item bigint, created_at {_TS}, kind string, "
    "sale_type string, order_id bigint, order_store_id bigint, status string, route_meters bigint, "
    f"planned_at {_TS}, delivered_at {_TS}, buyer_name string, party_id bigint, party_name string",
    "vehicles": "vehicle_id bigint, plate string, kind string, model string, year bigint, "
    "store_ids array<bigint>, tracker struct<device_id: string, groups: array<string>, "
    "last_driver_name: string, fuel: struct<type: string, consumption_per_km: string, price: double>>",
    "tracker_pings": f"device_id string, plate string, captured_at {_TS}, received_at {_TS}, "
    "latitude double, longitude double, speed_kmh double, ignition_on boolean, is_plugged boolean, "
    "driver_name string",
    "refuels": f"refuel_id bigint, store_id bigint, fueled_at {_TS}, vehicle_id bigint, "
    f"station_store_id bigint, total {_MONEY}, litres_1 {_MONEY}, litres_2 {_MONEY}, km bigint",
    "expenses": f"expense_id bigint, store_id bigint, expense_date date, due_at {_TS}, paid_at {_TS}, "
    "cost_center_id bigint, cost_center string, payee string, description string, "
    f"amount {_MONEY}, notes string",
    "purchase_invoices": f"invoice_id bigint, store_id bigint, created_at {_TS}, issued_at {_TS}, "
    f"operation string, cost_center_id bigint, cost_center string, total {_MONEY}, "
    f"allocations array<struct<asset_id: bigint, vehicle_id: bigint, amount: {_MONEY}, description: string>>",
    "outbound_documents": f"doc_id bigint, doc_type string, store_id bigint, issued_at {_TS}, "
    f"operation string, status string, cost_center string, total {_MONEY}, notes string",
}


def schema_of(name: str) -> StructType:
    parsed: DataType = _parse_datatype_string(SCHEMAS[name])
    assert isinstance(parsed, StructType)
    return parsed


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of ``name`` in order, cast to their declared types."""
    fields = schema_of(name).fields
    missing = [f.name for f in fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"table {name} lacks columns {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in fields])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema.

    Handing the schema to the reader skips schema inference (no footer
    reads while planning) and fixes names, order and types; a declared
    column the files lack reads as NULL.
    """
    return spark.read.schema(schema_of(name)).parquet(f"{root.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy accessor for the raw tables under one root folder.

    ``tables.trips`` reads and conforms the trips table on first use. Frames
    can also be supplied directly (``Tables.of(spark, trips=df, ...)``), which
    is how tests feed hand-built rows through the same reports.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = {}
        for name, df in (frames or {}).items():
            self._frames[name] = conform(df, name) if name in SCHEMAS else df

    @classmethod
    def of(cls, spark: SparkSession, **frames: DataFrame) -> "Tables":
        return cls(spark, None, frames)

    def get(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.root is None:
                raise KeyError(f"table {name} was not supplied")
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self.get(name)


def as_tables(spark: SparkSession, source: str | Tables) -> Tables:
    """Accept either a folder of Parquet tables or a ready :class:`Tables`."""
    return source if isinstance(source, Tables) else Tables(spark, source)
