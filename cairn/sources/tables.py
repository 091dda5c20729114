"""The five input tables and their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

PASSENGERS = "passenger_manifest"
HOUSES = "house_listings"
TITLES = "movie_titles"
RATINGS = "movie_ratings"
PAIRS = "question_pairs"

INPUT_TABLES = (PASSENGERS, HOUSES, TITLES, RATINGS, PAIRS)

# Column order and types of each input, as DDL.  The delimited readers use these
# to read text exports by position with no type inference.
PASSENGER_SCHEMA = (
    "passenger_id bigint, survived int, pclass int, name string, sex string, age double, "
    "sibsp int, parch int, ticket string, fare double, cabin string, embarked string"
)
HOUSE_SCHEMA = (
    "house_id bigint, ms_subclass int, ms_zoning string, lot_frontage string, lot_area double, "
    "street string, alley string, lot_shape string, land_contour string, utilities string, "
    "lot_config string, neighborhood string, condition1 string, bldg_type string, "
    "house_style string, overall_qual int, overall_cond int, year_built int, "
    "year_remod_add int, mas_vnr_area string, bsmt_qual string, gr_liv_area double, "
    "garage_cars int, garage_yr_blt string, pool_area double, pool_qc string, misc_val double, "
    "mo_sold int, yr_sold int, sale_condition string, sale_price double"
)
RATING_SCHEMA = "user_id int, item_id int, rating double, rated_at timestamp"
TITLE_SCHEMA = "item_id int, title string, release_date date, genres array<string>"
PAIR_SCHEMA = (
    "id bigint, qid1 bigint, qid2 bigint, question1 string, question2 string, is_duplicate int"
)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder; Catalyst prunes and pushes filters into it."""
    return spark.read.parquet(table_path(data_dir, name))


def schema_fields(ddl: str) -> list[tuple[str, str]]:
    """Split a flat DDL string into (name, type) pairs."""
    out = []
    depth = 0
    start = 0
    parts = []
    for i, ch in enumerate(ddl):
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        elif ch == "," and depth == 0:
            parts.append(ddl[start:i])
            start = i + 1
    parts.append(ddl[start:])
    for part in parts:
        name, dtype = part.strip().split(" ", 1)
        out.append((name, dtype.strip()))
    return out
