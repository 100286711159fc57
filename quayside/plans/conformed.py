"""The conformed layer over one folder of landed source tables.

``Conformed(spark, root)`` wires the operators into the standard flow

    positions -> identity -> rekeyed fixes -> fence tags -> port calls -> voyage legs

plus the dimensions and the operator bridge. Every attribute is a lazy
DataFrame built once per instance, so a job that needs several of them
composes one Catalyst plan and shares its exchanges.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators import dimensions, ports, positions, reports, voyages
from quayside.operators.sizing import broadcast_if_small
from quayside.sources import Tables, store


class Conformed:
    def __init__(self, spark: SparkSession, root: str, radius_nm: float = 5.0):
        self.spark = spark
        self.root = root
        self.radius_nm = radius_nm
        self.src = Tables(spark, root)

    # Ports and lanes -------------------------------------------------------
    @cached_property
    def fences(self) -> DataFrame:
        return ports.port_fences(self.src.port_index)

    @cached_property
    def proforma(self) -> DataFrame:
        return voyages.lane_proforma(self.src.schedules)

    # Positions and identity ------------------------------------------------
    @cached_property
    def positions(self) -> DataFrame:
        return self.src.ais_positions

    @cached_property
    def identity(self) -> DataFrame:
        # One row per radio id: small, and read by re-keying, the operator
        # bridge and the quality counts, so it is materialized once.
        return store.checkpoint(positions.resolve_identity(self.positions))

    @cached_property
    def rekeyed(self) -> DataFrame:
        return positions.rekey_fixes(self.positions, self.identity)

    @cached_property
    def tagged(self) -> DataFrame:
        return positions.assign_geofence(self.rekeyed, self.fences, self.radius_nm)

    @cached_property
    def track_widths(self) -> DataFrame:
        # Sized on the raw reports: two columns are read, and nothing is decoded.
        hulls = broadcast_if_small(self.identity.select("mmsi", F.col("imo").alias("vessel_imo")))
        return voyages.busy_track_widths(self.positions.select("mmsi", "base_date_time").join(hulls, "mmsi"), "base_date_time")

    @cached_property
    def calls(self) -> DataFrame:
        # Both facts and every report read the calls.
        return store.checkpoint(voyages.detect_port_calls(self.tagged, widths=self.track_widths))

    @cached_property
    def fact_port_call(self) -> DataFrame:
        return voyages.fact_port_call(self.calls, self.fences)

    @cached_property
    def legs(self) -> DataFrame:
        return voyages.voyage_legs(self.calls, self.fences, self.proforma)

    # Dimensions ------------------------------------------------------------
    @cached_property
    def vessel_dimension(self) -> DataFrame:
        return dimensions.vessel_dimension(self.src.vessel_snapshots)

    @cached_property
    def carrier_dimension(self) -> DataFrame:
        return dimensions.carrier_dimension(self.src.carriers)

    @cached_property
    def current_vessels(self) -> DataFrame:
        return dimensions.current_vessels(self.src.vessel_snapshots)

    @cached_property
    def current_carriers(self) -> DataFrame:
        return dimensions.current_carriers(self.src.carriers)

    @cached_property
    def operators(self) -> DataFrame:
        return dimensions.assign_operators(self.identity.select("imo"), self.current_carriers.select("scac"))

    @cached_property
    def dim_port(self) -> DataFrame:
        return dimensions.dim_port(self.fences)

    @cached_property
    def dim_lane(self) -> DataFrame:
        return dimensions.dim_lane(self.proforma)

    # Reports ---------------------------------------------------------------
    @cached_property
    def eta_reliability(self) -> DataFrame:
        return reports.eta_reliability(
            self.legs, self.current_vessels, self.operators, self.current_carriers
        )

    @cached_property
    def dwell_trend(self) -> DataFrame:
        return reports.dwell_trend(self.calls, self.fences)
