"""Lazy access to the raw, latest-state and curated tables of one data folder.

``Layers`` builds each table once per instance, as a lazy DataFrame, so a job
that needs several of them composes one plan; nothing is collected.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from .. import config as cfg
from ..operators import cohort, curate, scores
from ..session import checkpoint_root, configure
from ..sources import changelog


class Layers:
    """Tables derived from the change logs found in ``base_dir``.

    ``base_dir`` holds ``user_changelog``, ``journey_changelog`` and
    ``session_changelog`` (and ``session_export`` for the flat snapshot) as
    Parquet data sets named ``<table>.parquet``.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        as_of: dt.date = cfg.DEFAULT_AS_OF,
        cutoff: dt.datetime = cfg.DEFAULT_CUTOFF,
        fmt: str = "parquet",
        latest: dict[str, DataFrame] | None = None,
        materialize: bool = False,
        store_people: bool = True,
    ):
        self.spark = configure(spark)
        self.base_dir = base_dir.rstrip("/") if base_dir else ""
        self.as_of = as_of
        self.cutoff = cutoff
        self.fmt = fmt
        # Latest states kept elsewhere (for example by the streaming refresh)
        # replace the ones rebuilt from the change logs.
        self._latest = latest or {}
        self.materialize = materialize
        self.store_people = store_people

    @classmethod
    def from_latest(cls, spark: SparkSession, latest: dict[str, DataFrame], **kwargs) -> "Layers":
        """Layers over latest-state frames keyed by collection name."""
        return cls(spark, "", latest=latest, **kwargs)

    def path(self, table: str) -> str:
        return f"{self.base_dir}/{table}.{self.fmt}"

    def log(self, collection: str) -> DataFrame:
        return changelog.read_changelog(
            self.spark, self.path(changelog.TABLE_NAMES[collection]), collection, self.fmt
        )

    def _stored(self, df: DataFrame) -> DataFrame:
        """Optionally materialise a curated table that later steps read several times.

        By default the tables stay lazy: branches of one job share the latest states
        through exchange reuse, which is cheapest for one report. With ``materialize``
        they are stored once in the cluster's checkpoint folder. Latest states are
        never stored here, as their payloads hold names, tax ids and birth dates.
        """
        if not self.materialize:
            return df
        checkpoint_root(self.spark)
        return df.checkpoint(eager=True)

    @cached_property
    def user_log(self) -> DataFrame:
        return self.log("users")

    @cached_property
    def journey_log(self) -> DataFrame:
        return self.log("journeys")

    @cached_property
    def session_log(self) -> DataFrame:
        return self.log("sessions")

    @cached_property
    def latest_users(self) -> DataFrame:
        if "users" in self._latest:
            return self._latest["users"]
        return changelog.latest_state(self.user_log, "users")

    @cached_property
    def latest_journeys(self) -> DataFrame:
        if "journeys" in self._latest:
            return self._latest["journeys"]
        return changelog.latest_state(self.journey_log, "journeys")

    @cached_property
    def latest_sessions(self) -> DataFrame:
        if "sessions" in self._latest:
            return self._latest["sessions"]
        return changelog.latest_state(self.session_log, "sessions")

    @cached_property
    def participants(self) -> DataFrame:
        return curate.participants(self.latest_users)

    @cached_property
    def units(self) -> DataFrame:
        return self._stored(curate.health_units(self.latest_users))

    @cached_property
    def journeys(self) -> DataFrame:
        return curate.journeys(self.latest_journeys)

    @cached_property
    def sessions(self) -> DataFrame:
        return self._stored(curate.sessions(self.latest_sessions))

    @cached_property
    def scores(self) -> DataFrame:
        return curate.scores(self.latest_users, self.latest_journeys)

    @cached_property
    def score_log(self) -> DataFrame:
        return curate.score_log(self.latest_users, self.latest_journeys)

    @cached_property
    def latest_scores(self) -> DataFrame:
        return scores.latest_scores(self.score_log)

    @cached_property
    def cohort_people(self) -> DataFrame:
        """Cohort participants at participant grain, before sessions are attached.

        Stored once per job when ``store_people`` is set (the default): attaching
        sessions reads it twice (inner join and anti-join) and reports read it
        again per user, so storing it computes the latest states beneath it once.
        """
        people = cohort.cohort_participants(self.participants, self.units, self.latest_scores, self.cutoff)
        if self.store_people:
            checkpoint_root(self.spark)
            return people.checkpoint(eager=True)
        return people

    @cached_property
    def dashboard_cohort(self) -> DataFrame:
        return cohort.cohort_rows(self.cohort_people, self.sessions)

    @cached_property
    def adherence(self) -> DataFrame:
        """Classified cohort rows. Classification and the city filter use only
        participant attributes, so the rows are the classified participants with
        their sessions attached; both report branches share the participant frame."""
        rows = cohort.with_sessions(self.classified_people, self.sessions)
        return rows.select(*cohort.ADHERENCE_COLUMNS)

    @cached_property
    def adherent_rows(self) -> DataFrame:
        return cohort.adherent_rows(self.adherence)

    @cached_property
    def non_adherent_rows(self) -> DataFrame:
        return cohort.non_adherent_rows(self.adherence)

    @cached_property
    def classified_people(self) -> DataFrame:
        """Cohort participants cleaned and classified; every one has at least one
        cohort row and all classification inputs are participant attributes."""
        return cohort.classify(self.cohort_people)

    @cached_property
    def adherent_progress(self) -> DataFrame:
        """One row per adherent participant with the number of sessions held and completed."""
        return self.progress_in()

    def progress_in(self, cities: list[str] | None = None, units: list[str] | None = None) -> DataFrame:
        """``adherent_progress`` of chosen cities and units; others are dropped before sessions are read."""
        return cohort.with_progress(cohort.filter_territory(self.adherent_users, cities, units), self.sessions)

    @cached_property
    def adherent_users(self) -> DataFrame:
        """One row per adherent participant, computed without the session rows."""
        return cohort.adherent_rows(self.classified_people).select(*cohort.USER_COLUMNS)
