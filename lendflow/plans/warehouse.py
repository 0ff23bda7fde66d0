"""The loan warehouse over one folder of raw feed tables.

``Warehouse`` builds each layer once and stores it as Parquet under the
shared work folder (``spark.checkpoint.dir``): cleaned feeds, per-row staging
verdicts, staging states and the feature mart.  Stored layers cut lineage,
survive lost executors and are reused by every report that reads them.  The
folder name is a digest of the inputs, so changed inputs get new layers; a
cleaned feed depends on that feed alone, and its verdicts on it and the
customers.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow import __version__
from lendflow.operators.upsert import annotate_deliveries, final_state, first_accepted, row_identity
from lendflow.plans.cleaning import CLEANERS
from lendflow.plans.feeds import FEEDS, FEEDS_BY_NAME, FEEDS_BY_TABLE, read_feed, stage
from lendflow.plans.mart import build_mart, rebuilt
from lendflow.session import work_root
from lendflow.sources.keyed import KeyedTable
from lendflow.sources.storage import fingerprint, stored_by_key, stored_once

_OPEN: dict[tuple[str, str], "Warehouse"] = {}


def _code_digest() -> str:
    """Digest of the code that loan layers depend on, so layers built by other code are never reused."""
    from importlib import resources

    h = hashlib.sha256(__version__.encode())
    root = resources.files("lendflow")
    stack = [root]
    files = []
    while stack:
        node = stack.pop()
        for child in node.iterdir():
            if child.is_dir():
                if child.name not in ("llm", "__pycache__"):
                    stack.append(child)
            elif child.name.endswith((".py", ".sql")):
                files.append(child)
    for f in sorted(files, key=lambda x: str(x)):
        h.update(str(f).encode())
        h.update(f.read_bytes())
    return h.hexdigest()[:16]


_CODE = _code_digest()


class Warehouse:
    """Layers derived from the raw feeds in ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")
        self._inputs = {f.name: fingerprint(spark, f"{self.data_dir}/{f.name}.parquet") for f in FEEDS}
        self.root = self._folder(*self._inputs)
        self._tables: dict[str, DataFrame] = {}

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str) -> "Warehouse":
        """The warehouse of ``data_dir`` as its files are now; its layers are built at most once."""
        current = cls(spark, data_dir)
        return _OPEN.setdefault((spark.sparkContext.applicationId, current.root), current)

    def _folder(self, *feeds: str) -> str:
        """Where layers that depend on these feeds are stored."""
        inputs = "".join(self._inputs[f] for f in sorted(set(feeds)))
        return f"{work_root(self.spark)}/warehouse/{hashlib.sha256((_CODE + inputs).encode()).hexdigest()[:16]}"

    def _stored(self, rel: str, build, feeds: tuple[str, ...] = (), keys: tuple[str, ...] = ()) -> DataFrame:
        """The layer stored at ``rel``, built (by calling ``build``) only if absent; it depends on ``feeds`` or, if none, on all.

        Layers with ``keys`` lie in buckets by them: rows are dealt once, when they are judged, and stay so in all later layers.
        """
        if rel not in self._tables:
            path = f"{self._folder(*feeds) if feeds else self.root}/{rel}"
            self._tables[rel] = stored_by_key(self.spark, path, build, *keys) if keys else stored_once(self.spark, path, build)
        return self._tables[rel]

    # Raw and cleaned feeds -------------------------------------------------
    def raw(self, feed: str) -> DataFrame:
        return read_feed(self.spark, self.data_dir, feed)

    def _cleaned_with_source(self, feed: str) -> DataFrame:
        """The cleaned feed, plus ``__row``: the identity of the raw row it came from."""
        raw = self.raw(feed)
        tagged = raw.withColumn("__row", row_identity(raw.columns))
        if not FEEDS_BY_NAME[feed].cleaned:
            return tagged

        def build():
            # Only rows that did not parse are kept as they came.
            done = CLEANERS[feed](tagged.withColumn("__raw", F.struct(*raw.columns)))
            return done.withColumn("__raw", F.when(F.size("failed_columns") > 0, F.col("__raw")))

        return self._stored(f"clean/{feed}", build, (feed,)).drop("failed_columns", "__raw")

    def cleaned(self, feed: str) -> DataFrame:
        """Cleaned rows of a feed (raw rows for feeds that need no cleaning)."""
        return self._cleaned_with_source(feed).drop("__row")

    def clean_quarantine(self, feed: str) -> DataFrame:
        """Raw rows whose amount text did not parse, with the failed column names."""
        self._cleaned_with_source(feed)
        stored = self._tables[f"clean/{feed}"]
        return stored.where(F.size("failed_columns") > 0).select("__raw.*", "failed_columns")

    # Staging ------------------------------------------------------------------
    def annotated(self, table: str) -> DataFrame:
        """One row per distinct raw row with its staged values and verdict."""
        feed = FEEDS_BY_TABLE[table]

        def build():
            staged = stage(feed, self._cleaned_with_source(feed.name), keep=("__row",))
            parent = self.customer_since() if feed.parent else None
            return annotate_deliveries(staged, feed.keys, feed.value_columns, parent=parent)

        return self._stored(f"verdicts/{table}", build, (feed.name, "demographics"), feed.keys)

    def verdicts(self) -> dict[str, DataFrame]:
        """The judged staging rows of all six tables."""
        return {f.stage_table: self.annotated(f.stage_table) for f in FEEDS}

    def customer_since(self) -> DataFrame:
        """(customer_id, since): when each customer first had a staged state."""
        return self._stored("customer_since", lambda: first_accepted(self.annotated("customer"), "customer_id"),
                            ("demographics",), ("customer_id",))

    def state(self, table: str, as_of=None) -> DataFrame:
        """The staging table after all deliveries (or those received by ``as_of``)."""
        feed = FEEDS_BY_TABLE[table]

        def build():
            return final_state(self.annotated(table), feed.keys, feed.value_columns, as_of=as_of)

        if as_of is not None:
            return build()
        return self._stored(f"stg/{table}", build, (feed.name, "demographics"), feed.keys)

    def states(self, as_of=None) -> dict[str, DataFrame]:
        return {f.stage_table: self.state(f.stage_table, as_of) for f in FEEDS}

    # Mart ---------------------------------------------------------------------
    def mart(self, as_of=None) -> DataFrame:
        """The feature mart (as of a past moment when ``as_of`` is given)."""
        if as_of is not None:
            return build_mart(self.states(as_of))
        return self._stored("mart/loan_default_features", lambda: build_mart(self.states()))


def touched_customers(wh: Warehouse, after, until) -> DataFrame:
    """Customers with an applied change in any feed delivered in (after, until]."""
    frames = []
    for f in FEEDS:
        t = F.col("received_at")
        frames.append(wh.annotated(f.stage_table)
                      .where(F.col("reason").isNull() & (t > F.lit(after).cast("timestamp"))
                             & (t <= F.lit(until).cast("timestamp")))
                      .select("customer_id"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.distinct()


def refresh_mart(wh: Warehouse, mart: KeyedTable, after, until) -> None:
    """Bring a stored mart from its state at ``after`` forward to ``until``.

    Only customers touched by deliveries in between are rebuilt, and only the
    folders that hold them are rewritten.
    """
    verdicts = {f.stage_table: wh.annotated(f.stage_table).where(F.col("received_at") <= until) for f in FEEDS}
    touched = touched_customers(wh, after, until).checkpoint()
    mart.replace(touched, rebuilt(touched, verdicts))
