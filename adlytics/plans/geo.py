"""Geocoder response and property-graph jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlytics.operators import graph, poi
from adlytics.plans import inputs
from adlytics.sources import geocode
from adlytics.sources.snapshots import new_run_dir


def geocode_load(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Successful responses; unparsable lines are written to a quarantine folder."""
    lines = inputs.geocode_lines(spark, data_dir)
    path = quarantine_dir or new_run_dir(spark, "geocode_quarantine")
    geocode.unparsable_lines(lines).write.mode("errorifexists").parquet(path)
    return geocode.geocode_load(lines)


def _pois(spark: SparkSession, data_dir: str) -> DataFrame:
    return geocode.poi_explode(geocode.successful_responses(inputs.geocode_lines(spark, data_dir)))


def poi_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per POI object of each successful geocoder response."""
    return _pois(spark, data_dir)


def poi_area_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """POIs per usable business area."""
    return poi.poi_area_counts(_pois(spark, data_dir))


def poi_type_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category tokens of all POIs."""
    return poi.poi_type_counts(_pois(spark, data_dir))


def poi_area_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category tokens per usable business area."""
    return poi.poi_area_type_counts(_pois(spark, data_dir))


def graph_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Property-graph vertices, with defaults for edge endpoints that have no row."""
    return graph.graph_build(inputs.graph_vertices(spark, data_dir), inputs.graph_edges(spark, data_dir))


def graph_vertex_count(spark: SparkSession, data_dir: str, role: str = "postdoc") -> DataFrame:
    """Vertices of the built graph whose role equals ``role``."""
    return graph.graph_vertex_count(graph_build(spark, data_dir), role)


def graph_edge_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges whose source ID is greater than the target ID."""
    return graph.graph_edge_count(inputs.graph_edges(spark, data_dir))


def property_graph_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postdoc vertices and descending edges in one row."""
    return graph.property_graph_counts(
        inputs.graph_vertices(spark, data_dir), inputs.graph_edges(spark, data_dir)
    )
