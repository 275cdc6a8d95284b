"""Derived DataFrames of one set of landed tables, built once per job.

Each property is lazy and cached on the object, so a job that needs the same
intermediate twice (records for the batch and for the weather labels, network
capacities for the source choice and for the measures) builds one plan for it.
The parsed outputs that several steps read (city records, the newest reading
per coordinate, the capacity per network) are checkpointed on first use: they
are far smaller than the pages and payloads they come from, so each body is
parsed once per job however many steps use it.
"""

from __future__ import annotations

import copy
from functools import cached_property

from pyspark.sql import DataFrame

from placeflow.operators import bikes, history, records, weather
from placeflow.operators.ordering import add_positions
from placeflow.sources.html import CITY_TABLE_CLASS, html_table_rows
from placeflow.sources.landed import Landed


class CityInputs:
    def __init__(
        self,
        pages: DataFrame,
        weather_payloads: DataFrame | None = None,
        catalog: DataFrame | None = None,
        details: DataFrame | None = None,
        snapshots: DataFrame | None = None,
        css_class: str = CITY_TABLE_CLASS,
        latest_readings: DataFrame | None = None,
        detail_capacity: DataFrame | None = None,
    ):
        """``latest_readings`` and ``detail_capacity`` may be given directly when a
        stream maintains them; otherwise they are derived from the payloads."""
        self.pages = pages
        self._latest_readings = latest_readings
        self._detail_capacity = detail_capacity
        self.weather_payloads = weather_payloads
        self.catalog = catalog
        self.details = details
        self.snapshots = snapshots
        self.css_class = css_class

    @classmethod
    def from_landed(cls, landed: Landed) -> "CityInputs":
        return LandedInputs(landed)

    @cached_property
    def shared(self) -> "CityInputs":
        """The same inputs for several runs: what each of them reads, whatever is stored,
        is computed and written out once."""
        for name in ("ranked", "latest_readings"):
            getattr(self, name)
        other = copy.copy(self)
        for name in ("seen_states", "network_capacity", "bike_status"):
            setattr(other, name, getattr(other, name).checkpoint(eager=True))
        # Ranked rows are written out already, so the measures are taken from them.
        other.weather_labels = other.weather_positions.drop("_rank")
        other.label_capacity = other.label_positions.drop("_rank")
        return other

    def with_snapshots(self, snapshots: DataFrame) -> "CityInputs":
        """The same inputs beside other saved capacities. What comes from pages and
        payloads is computed once and shared."""
        other = copy.copy(self.shared)
        for name in ("snapshot_rows", "snapshot_capacity", "source_choice", "bike_source"):
            other.__dict__.pop(name, None)
        other.snapshots = snapshots
        return other

    # -- list pages ------------------------------------------------------------
    @cached_property
    def rows(self) -> DataFrame:
        return html_table_rows(self.pages.select("page_id", "html"), self.css_class)

    @cached_property
    def classified(self) -> DataFrame:
        return records.classify_rows(self.rows)

    @cached_property
    def records(self) -> DataFrame:
        return records.records_from(self.classified).checkpoint(eager=True)

    @cached_property
    def latest_records(self) -> DataFrame:
        """Deduplicated records with their first position (page_id, row_pos)."""
        return records.latest_records(self.records)

    @cached_property
    def ranked(self) -> DataFrame:
        """Deduplicated records with their dense load rank (checkpointed)."""
        return records.ranked_records(self.records)

    @cached_property
    def seen_states(self) -> DataFrame:
        return records.distinct_states(self.records)

    # -- weather ---------------------------------------------------------------
    @cached_property
    def readings(self) -> DataFrame:
        return weather.weather_readings(self.weather_payloads)

    @cached_property
    def latest_readings(self) -> DataFrame:
        if self._latest_readings is not None:
            return self._latest_readings
        return weather.latest_weather_reading(self.readings).checkpoint(eager=True)

    @cached_property
    def weather_labels(self) -> DataFrame:
        """(label, page_id, row_pos, city, state, temp_f) of every record with a
        reading; (page_id, row_pos) orders them as the rank does."""
        return weather.weather_by_label(self.latest_records, self.latest_readings)

    @cached_property
    def weather_positions(self) -> DataFrame:
        """``weather_labels`` with _rank, their 1-based position among each other."""
        return add_positions(self.weather_labels, ["page_id", "row_pos"], "_rank")

    def weather_measures(self) -> DataFrame:
        """Temperatures keyed by city name, ordered by listing position."""
        return weather.weather_measures(self.weather_labels)

    # -- bikes -----------------------------------------------------------------
    @cached_property
    def networks(self) -> DataFrame:
        return bikes.network_catalog(self.catalog)

    @cached_property
    def us_networks(self) -> DataFrame:
        return bikes.us_networks(self.networks)

    @cached_property
    def located_networks(self) -> DataFrame:
        """Each US network once, with its last label and position (checkpointed)."""
        return bikes.located_networks(self.catalog).checkpoint(eager=True)

    @cached_property
    def bike_weather_history(self) -> DataFrame:
        return history.bike_weather_history(
            bikes.detail_history(self.details), self.located_networks, self.latest_records, self.readings
        )

    @cached_property
    def latest_details(self) -> DataFrame:
        return bikes.latest_details(self.details)

    @cached_property
    def detail_capacity(self) -> DataFrame:
        if self._detail_capacity is not None:
            return self._detail_capacity
        return bikes.detail_capacity(self.latest_details).checkpoint(eager=True)

    @cached_property
    def network_capacity(self) -> DataFrame:
        return bikes.network_capacity(self.us_networks, self.detail_capacity)

    @cached_property
    def label_capacity(self) -> DataFrame:
        return bikes.label_capacity(self.network_capacity)

    @cached_property
    def label_positions(self) -> DataFrame:
        """``label_capacity`` with _rank, the 1-based position of each label."""
        return add_positions(self.label_capacity, ["first_payload_id", "first_pos"], "_rank")

    @cached_property
    def snapshot_rows(self) -> DataFrame:
        return bikes.read_bike_snapshot(self.snapshots)

    @cached_property
    def snapshot_capacity(self) -> DataFrame:
        return bikes.snapshot_capacity(self.snapshot_rows)

    @cached_property
    def bike_status(self) -> DataFrame:
        return bikes.landed_bike_status(self.catalog, self.network_capacity)

    @cached_property
    def source_choice(self) -> DataFrame:
        return bikes.bike_source_choice(self.bike_status, self.snapshots)

    @cached_property
    def bike_source(self) -> str:
        """The chosen source; one small aggregate job."""
        return self.source_choice.first()["source"]

    def bike_measures(self) -> DataFrame | None:
        return bikes.bike_measures(self.bike_source, self.label_capacity, self.snapshot_capacity)


class LandedInputs(CityInputs):
    """Inputs of one data folder; each table is opened when it is first needed."""

    def __init__(self, landed: Landed):
        self.landed = landed
        self.css_class = CITY_TABLE_CLASS
        self._latest_readings = None
        self._detail_capacity = None

    @cached_property
    def pages(self) -> DataFrame:
        return self.landed.city_pages()

    @cached_property
    def weather_payloads(self) -> DataFrame:
        return self.landed.weather_payloads()

    @cached_property
    def catalog(self) -> DataFrame:
        return self.landed.catalog_payloads()

    @cached_property
    def details(self) -> DataFrame:
        return self.landed.detail_payloads()

    @cached_property
    def snapshots(self) -> DataFrame:
        return self.landed.bike_snapshot()
