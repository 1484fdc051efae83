"""The daily refresh: land one logical date, rebuild, gate, audit.

``medallion_refresh`` is what the scheduler runs once per logical date (a
backfill is the same call with an older date). Published tables are written
before the gate and are not rolled back when it fails; the failure is audited
and raised.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.operators import quality
from stockyard.operators.landing import Delivery, LoadResult, list_deliveries, select_deliveries
from stockyard.plans.inputs import Inputs
from stockyard.plans.warehouse import Warehouse, run_concurrently
from stockyard.sources.feeds import FEEDS, FeedSpec


@dataclass
class RefreshResult:
    run_id: str
    logical_date: str
    loads: dict[str, LoadResult] = field(default_factory=dict)
    gate: DataFrame | None = None
    gate_error: quality.QualityGateFailed | None = None


def _run_id_for(inputs: Inputs, logical_date: str) -> str:
    """The batch id of the last delivery of ``logical_date`` across the feeds."""
    best = None
    for spec in FEEDS.values():
        for d in list_deliveries(inputs.feed(spec).where(F.col("logical_date") == logical_date)):
            if best is None or d.ingested_at > best.ingested_at:
                best = d
    return best.batch_id if best else f"manual__{logical_date}"


def medallion_refresh(
    inputs: Inputs,
    warehouse: Warehouse,
    logical_date: str,
    run_id: str | None = None,
    raise_on_gate: bool = True,
) -> RefreshResult:
    """Load every feed's deliveries of ``logical_date`` and its market run, rebuild and gate.

    Each step appends its own audit row; a failing step is audited with its
    error and re-raised. The gate evaluates all checks over the written raw
    and published tables before raising.
    """
    run_id = run_id or _run_id_for(inputs, logical_date)
    result = RefreshResult(run_id, logical_date)
    on_date = F.col("logical_date") == logical_date
    loads = {name: (lambda s=spec: warehouse.land(inputs.feed(s).where(on_date), s)) for name, spec in FEEDS.items()}
    if inputs.with_market:
        loads["market"] = lambda: warehouse.land_market(
            inputs.topics(),
            inputs.search().where(on_date),
            inputs.videos().where(on_date),
            inputs.comments().where(on_date),
        )
    landed = run_concurrently(loads)
    result.loads = {name: load for name, load in landed.items() if name != "market"}
    cleaned = warehouse.rebuild_silver(run_id=run_id)
    published = warehouse.rebuild_gold(cleaned, run_id=run_id)
    tables = {**warehouse.raw_tables(), **published}
    checks = quality.ALL_CHECKS if inputs.with_market else tuple(
        c for c in quality.ALL_CHECKS if "youtube" not in c.table
    )
    report_path = f"{warehouse.root}/quality/gate_results/run={run_id}"
    try:
        with warehouse.audit.step(run_id, "quality_gate"):
            result.gate = quality.quality_gate(tables, checks, report_path)
    except quality.QualityGateFailed as failed:
        result.gate = failed.report
        result.gate_error = failed
        if raise_on_gate:
            raise
    return result


def logical_dates_in_load_order(inputs: Inputs) -> list[str]:
    """Logical dates ordered by when their first delivery was loaded."""
    first: dict[str, object] = {}
    for spec in FEEDS.values():
        for d in list_deliveries(inputs.feed(spec)):
            if d.logical_date not in first or d.ingested_at < first[d.logical_date]:
                first[d.logical_date] = d.ingested_at
    return [d for d, _ in sorted(first.items(), key=lambda kv: kv[1])]


def replay_deliveries(warehouse: Warehouse, feed: DataFrame, spec: FeedSpec) -> list[Delivery]:
    """Land each delivery of ``feed`` as its own load, in load order.

    This is what a sequence of daily runs does; a backfill of an older date
    loaded later replaces only its own slice and wins on load time.
    """
    deliveries = list_deliveries(feed)
    for d in deliveries:
        warehouse.land(select_deliveries(feed, [d]), spec)
    return deliveries


def rebuild_tables(warehouse: Warehouse, silver_names: Sequence[str], gold_names: Sequence[str], run_id: str):
    cleaned = warehouse.rebuild_silver(silver_names, run_id=run_id)
    return warehouse.rebuild_gold(cleaned, gold_names, run_id=run_id)
