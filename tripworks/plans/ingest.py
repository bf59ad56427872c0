"""Incremental loading: find landing files the ledger has not seen, load them once.

Only file names travel to the driver (one row per landing file); the rows of
a file are cleaned and written by Spark.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripworks.config import DEFAULT_CONFIG, CleaningConfig
from tripworks.functions.columns import declared_year
from tripworks.plans.cleaning import clean_trips
from tripworks.sources.landing import landing_names
from tripworks.sources.ledger import FileLedger, state_of
from tripworks.sources.published import publish_trips, read_published


def unseen_files(listing: DataFrame, ledger_rows: DataFrame) -> DataFrame:
    """Landing base names that no ledger row names, whatever its status (exact match)."""
    names = landing_names(listing).select(F.col("base_name").alias("file_name"))
    return names.join(ledger_rows.select("file_name").distinct(), "file_name", "left_anti")


def file_load_status(listing: DataFrame, ledger_rows: DataFrame) -> DataFrame:
    """Every name in the landing area or the ledger, with whether it is there and its ledger state."""
    names = landing_names(listing).select(F.col("base_name").alias("file_name"), F.lit(True).alias("in_landing"))
    state = state_of(ledger_rows).select("file_name", "status", "transformed_at")
    joined = names.join(state, "file_name", "full_outer")
    return joined.select("file_name", F.coalesce(F.col("in_landing"), F.lit(False)).alias("in_landing"),
                         "status", "transformed_at")


@dataclass
class IngestReport:
    """What a load run saw and did."""

    unseen: list[str] = field(default_factory=list)
    loaded: list[str] = field(default_factory=list)
    refused: str | None = None


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)


def load_file(name: str, rows_of: Callable[[str], DataFrame], zones: DataFrame, root: str,
              exact: bool, config: CleaningConfig) -> None:
    """Cleans one landing file and replaces its year in the published table."""
    year = declared_year(name)
    publish_trips(clean_trips(rows_of(name), zones, exact, config), root, [year])


def ingest_new_files(
    listing: DataFrame,
    rows_of: Callable[[str], DataFrame],
    zones: DataFrame,
    ledger: FileLedger,
    root: str,
    max_files: int | None = 1,
    now: dt.datetime | None = None,
    exact: bool = False,
    config: CleaningConfig = DEFAULT_CONFIG,
) -> IngestReport:
    """Loads the landing files the ledger has never recorded.

    No unseen file: nothing happens.  More than ``max_files``: nothing is
    loaded and the ledger is unchanged; the names are reported.  Otherwise
    each file is registered as ``new``, cleaned, written over its year, and
    only then marked ``done``.  A file left at ``new`` by a failed run is not
    retried here (see :func:`resume_stalled_files`).  ``rows_of`` gives the
    raw rows of one file name.
    """
    now = now or _now()
    report = IngestReport(unseen=sorted(r["file_name"] for r in unseen_files(listing, ledger.events()).collect()))
    if not report.unseen:
        return report
    if max_files is not None and len(report.unseen) > max_files:
        report.refused = f"{len(report.unseen)} unseen files, at most {max_files} per run"
        return report
    years = [declared_year(n) for n in report.unseen]
    if len(set(years)) < len(years):
        report.refused = "several unseen files declare the same year"
        return report
    ledger.register(report.unseen, now)
    for name in report.unseen:
        load_file(name, rows_of, zones, root, exact, config)
        ledger.complete(name, now)
        report.loaded.append(name)
    return report


def resume_stalled_files(
    listing: DataFrame,
    rows_of: Callable[[str], DataFrame],
    zones: DataFrame,
    ledger: FileLedger,
    root: str,
    now: dt.datetime | None = None,
    exact: bool = False,
    config: CleaningConfig = DEFAULT_CONFIG,
) -> list[str]:
    """Reloads files the ledger still shows as ``new`` and that are in the landing area.

    Each such year is rewritten whole, so a half-written earlier attempt
    leaves no trace; the file is marked ``done`` after the write.
    """
    now = now or _now()
    names = landing_names(listing).select(F.col("base_name").alias("file_name"))
    stalled = ledger.state().where(F.col("status") == "new").join(names, "file_name", "left_semi")
    done = []
    for name in sorted(r["file_name"] for r in stalled.collect()):
        load_file(name, rows_of, zones, root, exact, config)
        ledger.complete(name, now)
        done.append(name)
    return done


def sync_actions(listing: DataFrame, ledger_rows: DataFrame) -> DataFrame:
    """What a sync does with every name in the landing area or the ledger: ``file_name, action, last_modified``.

    ``new``: never tracked; ``stalled``: its last load did not finish;
    ``changed``: uploaded again since its load; ``kept``: up to date;
    ``absent``: tracked, but no longer in the landing area.
    """
    names = landing_names(listing).select(F.col("base_name").alias("file_name"), "last_modified")
    joined = names.join(state_of(ledger_rows).select("file_name", "status", "transformed_at"), "file_name", "full_outer")
    action = (
        F.when(F.col("last_modified").isNull(), "absent")
        .when(F.col("status").isNull(), "new")
        .when(F.col("status") == "new", "stalled")
        .when(F.col("last_modified") > F.col("transformed_at"), "changed")
        .otherwise("kept")
    )
    return joined.select("file_name", action.alias("action"), "last_modified")


@dataclass
class SyncReport:
    """What one sync saw and did: the action of each file, trips published from it, and why loads failed."""

    actions: dict[str, str] = field(default_factory=dict)
    trips: dict[str, int] = field(default_factory=dict)
    failed: dict[str, str] = field(default_factory=dict)


def sync_landing_area(
    listing: DataFrame,
    rows_of: Callable[[str], DataFrame],
    zones: DataFrame,
    ledger: FileLedger,
    root: str,
    now: dt.datetime | None = None,
    exact: bool = True,
    config: CleaningConfig = DEFAULT_CONFIG,
) -> SyncReport:
    """Loads every landing file that is new, stalled or changed, each on its own.

    Untracked files are registered and changed ones reopened before any load,
    so a run that is cut short shows what is left to do.  Files are loaded in
    upload order, each replacing its year, and marked ``done`` after the write.
    A file without rows or without a year in its name fails, as does one whose load
    breaks: it stays ``new`` with its reason in the report, published years
    keep their rows, and the other files still load.  The next sync tries it again.
    """
    now = now or _now()
    # One row per file name.
    planned = sync_actions(listing, ledger.events()).orderBy("last_modified", "file_name").collect()
    report = SyncReport(actions={r["file_name"]: r["action"] for r in planned})
    due = {action: [name for name, a in report.actions.items() if a == action] for action in ("new", "stalled", "changed")}
    if due["new"]:
        ledger.register(due["new"], now)
    if due["changed"]:
        ledger.reopen(due["changed"], now)
    for name in (name for name, action in report.actions.items() if action in due):
        try:
            year = declared_year(name)
            if rows_of(name).isEmpty():
                raise ValueError(f"no rows: {name}")
            load_file(name, rows_of, zones, root, exact, config)
            report.trips[name] = read_published(listing.sparkSession, root).where(F.col("year") == year).count()
        except (ValueError, PySparkException, Py4JError) as error:
            report.failed[name] = str(error).splitlines()[0]
        else:
            ledger.complete(name, now)
    return report
