"""Data-quality reports on the mapping inputs: codes that fall through a step, repeated keys, review lists.

Every report is a set of anti joins or grouped counts, so it runs as ordinary shuffles and never gathers a
table on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermogrid.operators.areal import rank_pieces


def unmatched_codes(check: str, left: DataFrame, left_code: str, right: DataFrame, right_code: str) -> DataFrame:
    """(check, code) for every distinct `left_code` with no equal `right_code`; NULL matches nothing."""
    codes = left.select(F.col(left_code).alias("code")).distinct()
    other = right.select(F.col(right_code).alias("code")).distinct()
    return codes.join(other, codes.code == other.code, "left_anti").select(
        F.lit(check).alias("check"), codes.code.alias("code"))


def coverage_gaps(municipalities: DataFrame, commune_codes: DataFrame, commune_population: DataFrame,
                  picked: DataFrame) -> DataFrame:
    """Codes lost at each mapping step.

    no_area_code          municipality without a code-table row
    no_municipality       code-table municipality without an outline
    no_population         municipality without a population count
    no_population_square  municipality without a chosen population piece
    """
    return (
        unmatched_codes("no_area_code", municipalities, "insee_com", commune_codes, "com23_code")
        .unionByName(unmatched_codes("no_municipality", commune_codes, "com23_code", municipalities, "insee_com"))
        .unionByName(unmatched_codes("no_population", municipalities, "insee_com", commune_population, "com"))
        .unionByName(unmatched_codes("no_population_square", municipalities, "insee_com", picked, "insee_com"))
    )


def repeated_keys(source: str, df: DataFrame, key: str) -> DataFrame:
    """(source, key, n) for every non-NULL key carried by more than one row."""
    return (
        df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("key")).agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1).select(F.lit(source).alias("source"), "key", "n")
    )


def duplicate_keys(sources: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """Union of `repeated_keys` over (source name, table, key column) triples."""
    parts = [repeated_keys(name, df, key) for name, df, key in sources]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def missing_area_candidates(pieces: DataFrame, picked: DataFrame, max_rank: int = 99) -> DataFrame:
    """Top-ranked population pieces of municipalities that have pieces but no chosen one, for manual review."""
    chosen = picked.select("insee_com").distinct()
    lacking = pieces.join(chosen, "insee_com", "left_anti")
    ranked = rank_pieces(lacking.select("insee_com", "id_inspire", "ind_c", "area"))
    return ranked.where(F.col("rank_pop") <= max_rank).select(
        "insee_com", "id_inspire", "ind_c", "area", F.col("rank_pop").cast("int").alias("rank_pop"))
