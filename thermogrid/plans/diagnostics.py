"""Reports explaining why an area or municipality is missing from the mapped tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermogrid.operators import areal as A
from thermogrid.operators import diagnostics as D
from thermogrid.session import materialize
from thermogrid.sources.tables import Layers


def _pieces_and_pick(t: Layers) -> tuple[DataFrame, DataFrame]:
    """Square pieces of every municipality (stored once: the overlay is the costly step) and the chosen ones."""
    pieces = materialize(A.population_pieces(t.pop_squares, t.municipalities))
    return pieces, A.pop_centroid_pick(pieces)


def coverage_gaps_query(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Layers(spark, data_dir)
    _, picked = _pieces_and_pick(t)
    return D.coverage_gaps(t.municipalities, t.commune_codes, t.commune_population, picked)


def duplicate_keys_query(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Layers(spark, data_dir)
    _, picked = _pieces_and_pick(t)
    return D.duplicate_keys([
        ("municipalities", t.municipalities, "insee_com"),
        ("commune_codes", t.commune_codes, "com23_code"),
        ("pop_centroid_pick", picked, "insee_com"),
    ])


def missing_area_candidates_query(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Layers(spark, data_dir)
    pieces, picked = _pieces_and_pick(t)
    return D.missing_area_candidates(pieces, picked)
