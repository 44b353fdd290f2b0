"""Lazy access to the input tables of one data folder."""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline import __version__
from courtline.session import dataset_dir
from courtline.sources import store
from courtline.sources.tables import SCHEMAS, read_table


class Inputs:
    """Declared-schema readers for the tables in ``data_dir`` (read on first use).

    ``derived`` keeps tables built from them (the profile table, the
    feature table, ...) so that every step of one job that shares this
    object computes each of them once.  With ``backfill``, everything that reads
    the profiles gets them with empty positions filled from the roster.  With
    ``before``, box scores from that time on are left out of everything, as if they
    had not been played yet.
    """

    def __init__(self, spark: SparkSession, data_dir: str, backfill: bool = False, before: dt.datetime | None = None):
        self.backfill = backfill
        self.before = before
        self.spark = spark
        self.data_dir = data_dir
        self._derived: dict[tuple, DataFrame] = {}

    def derived(self, key: tuple, build: Callable[[], DataFrame]) -> DataFrame:
        """The table for ``key``, built by ``build`` on first request."""
        if key not in self._derived:
            self._derived[key] = build()
        return self._derived[key]

    @cached_property
    def fingerprint(self) -> str:
        paths = [f"{self.data_dir.rstrip('/')}/{name}.parquet" for name in SCHEMAS]
        return store.fingerprint(self.spark, paths)

    def key(self, *params) -> str:
        """A name for what is made from these inputs with ``params`` by this version of the library."""
        return hashlib.sha1(repr((__version__, self.fingerprint, self.backfill, self.before, params)).encode()).hexdigest()[:16]

    def shared(self, name: str, params: tuple, build: Callable[[], DataFrame]) -> DataFrame:
        """A derived table kept in the work folder for every job over the same inputs.

        Stored under the library version, the inputs' fingerprint and
        ``params``: jobs of later runs read it instead of recomputing it, and
        a new release or any change of an input file leads to a new table.
        """
        def load() -> DataFrame:
            table_dir = dataset_dir(self.spark, self.data_dir, "derived", name, self.key(*params))
            return store.stored(self.spark, table_dir, build)

        return self.derived(("shared", name, params), load)

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def box(self) -> DataFrame:
        box = self._read("box_scores")
        return box if self.before is None else box.where(F.col("gameDate") < F.lit(self.before))

    @cached_property
    def players(self) -> DataFrame:
        return self._read("players")

    @cached_property
    def teams(self) -> DataFrame:
        return self._read("teams")

    @cached_property
    def schedule(self) -> DataFrame:
        return self._read("schedule")

    @cached_property
    def injuries(self) -> DataFrame:
        return self._read("injuries")

    @cached_property
    def roster(self) -> DataFrame:
        return self._read("roster")

    @cached_property
    def profile_cache(self) -> DataFrame:
        return self._read("profile_cache")
