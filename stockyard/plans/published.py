"""Published tables built once per snapshot of the delivered tables, then shared by reports.

Reports are defined over the published tables, so they read them from a
written warehouse instead of re-deriving them from the raw feeds each time.
Every feed is a part of its own: a stock report lands the stock feed and
nothing else. A part lives in the cluster's shared folder under a key made
from its input files (path, size, modification time) and the library code.
Every build has a folder of its own and marks itself ready when complete, so a
half-built part is never read, two processes that build at once do not disturb
each other, and a changed input or library version gets a new one.
"""

from __future__ import annotations

import hashlib
import pathlib
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stockyard.operators import staging, terms
from stockyard.plans.inputs import Inputs
from stockyard.plans.layers import PUBLISHED_TABLES
from stockyard.plans.warehouse import BRONZE_SOURCES, GOLD_PLANS, SILVER_PLANS, Warehouse, run_concurrently
from stockyard.session import configure, shared_dir
from stockyard.sources.feeds import CHARGE, FEEDS, RATE, SUPPLIER, FeedSpec, table_path
from stockyard.storage.tables import full_refresh

READY_MARKER = "_PUBLISHED"


@dataclass(frozen=True)
class Part:
    """One independently built part: the delivered tables it reads, the tables it writes, and how."""

    inputs: tuple[str, ...]
    tables: tuple[str, ...]
    build: Callable[[Warehouse, Inputs], object]


def _refresh(wh: Warehouse, names: list[str]) -> None:
    cleaned = wh.rebuild_silver(names, run_id="publish")
    wh.rebuild_gold(cleaned, [n for n, (source, _) in GOLD_PLANS.items() if source in names], run_id="publish")


def _core_part(inputs: tuple[str, ...], sources: tuple[str, ...], land: Callable[[Warehouse, Inputs], object]) -> Part:
    cleaned = [name for name, (source, *_) in SILVER_PLANS.items() if source in sources]
    published = [name for name, (source, _) in GOLD_PLANS.items() if source in cleaned]
    raw = [f"bronze_{source}" for source in sources]

    def build(wh: Warehouse, given: Inputs) -> None:
        land(wh, given)
        _refresh(wh, cleaned)

    return Part(inputs, (*raw, *cleaned, *published), build)


def _feed_part(spec: FeedSpec) -> Part:
    return _core_part((spec.table,), (spec.source_name,), lambda wh, given: wh.land(given.feed(spec), spec))


def _land_market(wh: Warehouse, given: Inputs) -> None:
    wh.land_market(given.topics(), given.search(), given.videos(), given.comments())


def publish_suppliers(wh: Warehouse, given: Inputs) -> DataFrame:
    """Land the supplier deliveries and write the supplier master in full."""
    wh.land(given.feed(SUPPLIER), SUPPLIER)
    staged = staging.stage_suppliers(wh.bronze(SUPPLIER.source_name))
    return full_refresh(terms.dim_supplier(staged), wh.gold_path("dim_supplier"))


def publish_rates(wh: Warehouse, given: Inputs) -> DataFrame:
    """Land the exchange-rate deliveries and write the rate table in full."""
    wh.land(given.feed(RATE), RATE)
    staged = staging.stage_rates(wh.bronze(RATE.source_name))
    return full_refresh(terms.dim_exchange_rate(staged), wh.gold_path("dim_exchange_rate"))


def publish_charges(wh: Warehouse, given: Inputs) -> DataFrame:
    """Land charges and exchange rates and write the charge table in full, with euro amounts."""
    rates = publish_rates(wh, given)
    wh.land(given.feed(CHARGE), CHARGE)
    staged = staging.stage_charges(wh.bronze(CHARGE.source_name))
    return full_refresh(terms.fact_purchase_charges(staged, rates), wh.gold_path("fact_purchase_charges"))


CORE_PARTS = {name: _feed_part(spec) for name, spec in FEEDS.items()} | {
    "market": _core_part(
        ("topic_list", "search_responses", "video_responses", "comment_responses"),
        ("youtube_videos", "youtube_comments"),
        _land_market,
    ),
    "calendar": Part(
        (), ("dim_date",), lambda wh, _: wh.rebuild_gold({}, ["dim_date"], run_id="publish")
    ),
}
PARTS = CORE_PARTS | {
    "suppliers": Part((SUPPLIER.table,), ("dim_supplier",), publish_suppliers),
    "rates": Part((RATE.table,), ("dim_exchange_rate",), publish_rates),
    "charges": Part((CHARGE.table, RATE.table), ("fact_purchase_charges",), publish_charges),
}
PART_OF = {table: name for name, part in PARTS.items() for table in part.tables}

_locks: dict[str, threading.Lock] = {}
_code_key: str | None = None


def _library_key() -> str:
    global _code_key
    if _code_key is None:
        digest = hashlib.sha256()
        root = pathlib.Path(__file__).resolve().parents[1]
        for path in sorted(root.rglob("*.py")):
            digest.update(path.relative_to(root).as_posix().encode())
            digest.update(path.read_bytes())
        _code_key = digest.hexdigest()[:16]
    return _code_key


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def snapshot_key(spark: SparkSession, tables_dir: str, inputs: tuple[str, ...]) -> str:
    """A key that changes when any file of the given tables or the library changes."""
    digest = hashlib.sha256(_library_key().encode())
    for table in inputs:
        p, fs = _fs(spark, table_path(tables_dir, table))
        if not fs.exists(p):
            digest.update(f"{table}:absent".encode())
            continue
        files, found = fs.listFiles(p, True), []
        while files.hasNext():
            status = files.next()
            found.append(f"{status.getPath()}|{status.getLen()}|{status.getModificationTime()}")
        digest.update("\n".join(sorted(found)).encode())
    return digest.hexdigest()[:24]


def _ready_build(spark: SparkSession, root: str) -> str | None:
    """The first complete build under ``root``, if any."""
    p, fs = _fs(spark, root)
    if not fs.exists(p):
        return None
    builds = sorted(status.getPath().getName() for status in fs.listStatus(p))
    return next((f"{root}/{b}" for b in builds if fs.exists(_fs(spark, f"{root}/{b}/{READY_MARKER}")[0])), None)


def build_warehouse(given: Inputs, root: str) -> Warehouse:
    """Land every delivery and market run, then rebuild the cleaned and published tables."""
    wh = Warehouse(given.spark, root)
    run_concurrently({name: (lambda p=part: p.build(wh, given)) for name, part in CORE_PARTS.items()})
    return wh


def published_part(spark: SparkSession, tables_dir: str, name: str) -> Warehouse:
    """The written warehouse that holds one part of the current snapshot, built if missing."""
    configure(spark)
    part = PARTS[name]
    root = f"{shared_dir(spark)}/stockyard/published-{name}-{snapshot_key(spark, tables_dir, part.inputs)}"
    with _locks.setdefault(root, threading.Lock()):
        build = _ready_build(spark, root)
        if build is None:
            build = f"{root}/{uuid.uuid4().hex[:12]}"
            part.build(Warehouse(spark, build), Inputs(spark, tables_dir))
            spark.createDataFrame([("ready",)], "state string").write.text(f"{build}/{READY_MARKER}")
    return Warehouse(spark, build)


class WrittenTables(Mapping):
    """Tables of a snapshot by name; a table's part is built when it is first asked for."""

    def __init__(self, spark: SparkSession, tables_dir: str, names: tuple[str, ...]):
        self.spark, self.tables_dir, self.names = spark, tables_dir, names

    def __getitem__(self, name: str) -> DataFrame:
        if name not in PART_OF:
            raise KeyError(name)
        wh = published_part(self.spark, self.tables_dir, PART_OF[name])
        if name.startswith("bronze_"):
            return wh.bronze(name.removeprefix("bronze_"))
        return self.spark.read.parquet(wh.silver_path(name) if name in SILVER_PLANS else wh.gold_path(name))

    def __iter__(self) -> Iterator[str]:
        return iter(self.names)

    def __len__(self) -> int:
        return len(self.names)


def published_tables(spark: SparkSession, tables_dir: str) -> WrittenTables:
    """The published tables of ``tables_dir``, and its cleaned ones by name, as written."""
    return WrittenTables(spark, tables_dir, PUBLISHED_TABLES)


def raw_tables(spark: SparkSession, tables_dir: str) -> WrittenTables:
    """The six landed raw tables of ``tables_dir`` as written."""
    return WrittenTables(spark, tables_dir, tuple(f"bronze_{s}" for s in BRONZE_SOURCES))
