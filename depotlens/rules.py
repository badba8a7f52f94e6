"""Business constants and reporting periods."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Period:
    """Half-open reporting period [start, end) given as ISO dates."""

    start: str = "2023-01-01"
    end: str = "2026-01-01"

    def start_ts(self) -> Column:
        return F.lit(self.start).cast("timestamp_ntz")

    def end_ts(self) -> Column:
        return F.lit(self.end).cast("timestamp_ntz")

    def contains(self, ts: Column) -> Column:
        """Range test that Spark pushes down to the Parquet scan."""
        return (ts >= self.start_ts()) & (ts < self.end_ts())

    def contains_date(self, d: Column) -> Column:
        return (d >= F.lit(self.start).cast("date")) & (d < F.lit(self.end).cast("date"))

    def months(self) -> list[dt.date]:
        """First days of every month from start to the month before end."""
        s = dt.date.fromisoformat(self.start).replace(day=1)
        e = dt.date.fromisoformat(self.end)
        out = []
        while s < e:
            out.append(s)
            s = (s.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
        return out


DEFAULT_PERIOD = Period()


@dataclass(frozen=True)
class Rules:
    """Constants of the chain's business rules."""

    # Sales operations that count as sales; operation 45 is a future sale.
    sale_operations: tuple[int, ...] = (1, 2, 3, 45)
    future_sale_operation: int = 45
    closed_status: str = "FECHADO"
    # Sales modes: from stock, tied to a purchase order, future sale.
    mode_stock: str = "PRONTA_ENTREGA"
    mode_tied: str = "CASADA"
    mode_future: str = "FUTURA"
    # Stop values: sale type of a sales order, delivery kind, delivered, failed.
    order_sale_type: str = "ROMANEIO"
    delivery_kind: str = "ENTREGA"
    delivered: str = "ENTREGUE"
    failed: str = "NAO_ENTREGUE"
    # Service target in minutes, short and long haul bands in km, picking cap in minutes.
    target_minutes: int = 40
    short_haul_km: int = 7
    long_haul_km: int = 40
    picking_cap_minutes: int = 50
    # Round-trip limit of the success index, in seconds, and the one-day cap of clocked time.
    round_trip_limit_s: int = 2400
    day_cap_s: int = 86399
    # Business hours: Monday to Saturday, hours 7 to 19 inclusive.
    business_hours: tuple[int, int] = (7, 19)
    # Prefix of the chain's own branches as delivery recipients.
    own_company_prefix: str = "OWN COMPANY"
    # Courier payroll: cost centre 14 paid to this payee.
    courier_cost_center_id: int = 14
    courier_payee: str = "OWN COMPANY (COURIERS)"
    fleet_keyword: str = "FROTA"
    # Vehicle cost centres kept out of the store expense reports.
    vehicle_cost_centers: tuple[str, ...] = ("FROTA REPAROS/CONSERTOS", "FROTA COMBUSTIVEL", "PEDAGIO")
    toll_cost_center: str = "PEDAGIO"
    outsourced_courier_center: str = "DESPESAS COM ENTREGAS (MOTOBOY TERCEIRIZADO)"
    # Purchase and transfer operation names and their short labels.
    purchase_operation: str = "AQUISICAO DE MERCADORIAS DENTRO DO ESTADO PARA COMERCIALIZAC"
    purchase_label: str = "COMPRA MERCADORIAS"
    transfer_operation: str = "TRANSFERENCIA DE MERCADORIA(ENTRADA) - ESTADUAL"
    transfer_label: str = "TRANSFERENCIA MERCADORIA"
    merchandise_keyword: str = "MERCADORIA"
    purchase_excluded_keywords: tuple[str, ...] = ("CONSUMO", "COMODATO")
    distribution_centre_store: int = 1
    # Stock write-offs for own use: invoice operation, and order operation in the repair centre.
    writeoff_invoice_operation: str = "LANCAMENTO EFETUADO A TITULO DE BAIXA DE ESTOQUE (CONSUMO)"
    writeoff_order_operation: str = "BAIXA PARA CONSUMO"
    repair_cost_center: str = "FROTA REPAROS/CONSERTOS"
    maintenance_vehicle_kinds: tuple[str, ...] = ("MOTO", "CARRO")
    # Stores of the chain; 14 marks a station outside the chain.
    stores: tuple[int, ...] = tuple(range(1, 14))
    # Tracker fee per vehicle and month, with the month from which each applies.
    tracker_fees: tuple[tuple[str, str], ...] = (("1900-01-01", "69.90"), ("2024-08-01", "73.05"))
    # Idle engine sessions: link gap and minimum run, in seconds.
    ping_link_gap_s: int = 300
    min_idle_run_s: int = 180
    # Outlier fence multiplier and minimum distinct hours of the heat-map quality gate.
    fence_k: float = 1.5
    gate_min_hours: int = 5
    store_number_fallback: int = 999
    modes: tuple[str, ...] = field(default=("PRONTA_ENTREGA", "CASADA", "FUTURA"))


DEFAULT_RULES = Rules()
