"""Jobs over stored stat pages: raw table rows, clean club and player tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchcast import catalog
from pitchcast.operators.extraction import (PLAYER_TABLE, TEAM_TABLE, group_header,
                                            leaf_header, player_table, team_table)
from pitchcast.session import materialize, run_dir
from pitchcast.sources.files import csv_scan, csv_sink, json_scan, ndjson_sink
from pitchcast.sources.html_tables import table_headers, table_rows, with_presence

TEAM_TABLE_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()), T.StructField("row_index", T.IntegerType()),
    T.StructField("team", T.StringType()), T.StructField("played", T.StringType()),
])
PLAYER_TABLE_SCHEMA = T.StructType(
    [T.StructField("page_id", T.LongType()), T.StructField("row_index", T.IntegerType())]
    + [T.StructField(c, T.StringType())
       for c in ("player", "role", "team", "goals", "assists", "xg", "xag")])


def pages(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.load(spark, folder, catalog.STAT_PAGES)


def html_table_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows of the club and player tables of every page, both header rows kept."""
    return table_rows(pages(spark, folder), [TEAM_TABLE, PLAYER_TABLE])


def html_header_layouts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct header layouts per table id, with page counts."""
    headers = table_headers(pages(spark, folder), [TEAM_TABLE, PLAYER_TABLE])
    return (headers.select("table_id", "page_id", group_header().alias("group_header"),
                           leaf_header().alias("leaf_header"))
            .groupBy("table_id", "group_header", "leaf_header")
            .agg(F.count_distinct("page_id").alias("pages"),
                 F.min("page_id").alias("first_page_id")))


def pages_missing_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Pages lacking the club table or the player table outside comments."""
    flagged = with_presence(pages(spark, folder), {"has_team_table": TEAM_TABLE,
                                                   "has_player_table": PLAYER_TABLE})
    return (flagged.where(~(F.col("has_team_table") & F.col("has_player_table")))
            .select(F.col("page_id").cast("long").alias("page_id"), "url", "fetched_at",
                    "has_team_table", "has_player_table"))


def _write_clean_table(spark: SparkSession, rows: DataFrame, schema: T.StructType,
                       job: str) -> tuple[DataFrame, str, str]:
    """Write a clean table as NDJSON (parsed once), then as CSV from the written
    rows; return the rows read back from NDJSON and both paths."""
    base = run_dir(spark, job)
    json_path, csv_path = base + "/ndjson", base + "/csv"
    ndjson_sink(rows, json_path)
    written = json_scan(spark, json_path, schema)
    csv_sink(written, csv_path)
    return written, json_path, csv_path


def extract_team_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The clean club table of every page, written as CSV and NDJSON."""
    rows = team_table(table_rows(pages(spark, folder), [TEAM_TABLE]))
    written, _, _ = _write_clean_table(spark, rows, TEAM_TABLE_SCHEMA, "team_tables")
    return written


def player_rows(spark: SparkSession, folder: str) -> DataFrame:
    return player_table(table_rows(pages(spark, folder), [PLAYER_TABLE]))


def extract_player_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The clean player table of every page, written as CSV and NDJSON."""
    written, _, _ = _write_clean_table(spark, player_rows(spark, folder),
                                       PLAYER_TABLE_SCHEMA, "player_tables")
    return written


def clean_table_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the clean player table as CSV and NDJSON and read both back.

    Returns the rows read back from CSV. Raises if the NDJSON copy differs from
    the CSV copy, so a lossy round trip cannot pass silently.
    """
    _, json_path, csv_path = _write_clean_table(spark, player_rows(spark, folder),
                                                PLAYER_TABLE_SCHEMA, "round_trip")
    from_csv = csv_scan(spark, csv_path, PLAYER_TABLE_SCHEMA)
    from_json = json_scan(spark, json_path, PLAYER_TABLE_SCHEMA)
    differ = from_csv.exceptAll(from_json).unionByName(from_json.exceptAll(from_csv))
    if differ.limit(1).count():
        raise AssertionError("CSV and NDJSON copies of the player table differ")
    return from_csv


def column_labels() -> Column:
    """The leaf header with a distinct name for each column: a blank one is called ``unnamed``,
    and a repeated name gets the first suffix ``.1``, ``.2`` and so on that makes a new one."""
    header = F.transform(F.coalesce(leaf_header(), F.array().cast("array<string>")),
                         lambda n: F.coalesce(n, F.lit("unnamed")))

    def add(names: Column, labels: Column, name: Column) -> Column:
        suffixed = F.transform(F.sequence(F.lit(1), 2 * F.size(names)),
                               lambda i: F.concat_ws(".", name, i))
        new = F.filter(suffixed, lambda s: ~F.array_contains(names, s)
                       & ~F.array_contains(labels, s))
        return F.array_append(labels, F.when(F.array_contains(labels, name), F.get(new, 0))
                              .otherwise(name))

    return F.transform(F.array(header), lambda names: F.aggregate(
        names, F.array().cast("array<string>"), lambda labels, name: add(names, labels, name)))[0]


def extract_any_stat_table(spark: SparkSession, folder: str,
                           table_id: str = PLAYER_TABLE) -> DataFrame:
    """Any table id as a flat table whose columns come from its leaf header.

    Pages are parsed once, into a stored table. Only the distinct column names
    reach the driver, ordered by their first position in any page; cells are
    then looked up by name in each row's own header. Cells keep their text (no
    comma replacement).
    """
    rows = table_rows(pages(spark, folder), [table_id]).select(
        "page_id", "row_index", "cells", column_labels().alias("labels"))
    rows = materialize(spark, rows, "stat_table", "rows")
    names = (rows.select(F.posexplode("labels").alias("at", "label")).groupBy("label")
             .agg(F.min("at").alias("at")).orderBy("at", "label").collect())
    return rows.select("page_id", "row_index", *(
        F.get("cells", F.array_position("labels", r["label"]).cast("int") - 1).alias(r["label"])
        for r in names))
