"""Declared schemas and readers for the input tables.

Columns are always bound by name and cast to the declared type, so a file
with extra, missing-order or differently typed columns still reads the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_STAT_COLUMNS = (
    "numMinutes", "points", "assists", "blocks", "steals", "fieldGoalsAttempted",
    "fieldGoalsMade", "threePointersAttempted", "threePointersMade",
    "freeThrowsAttempted", "freeThrowsMade", "reboundsDefensive", "reboundsOffensive",
    "reboundsTotal", "foulsPersonal", "turnovers", "plusMinusPoints",
)

BOX_SCORES = T.StructType(
    [
        T.StructField("gameId", T.LongType()),
        T.StructField("personId", T.LongType()),
        T.StructField("firstName", T.StringType()),
        T.StructField("lastName", T.StringType()),
        T.StructField("gameDate", T.TimestampNTZType()),
        T.StructField("playerteamCity", T.StringType()),
        T.StructField("playerteamName", T.StringType()),
        T.StructField("opponentteamCity", T.StringType()),
        T.StructField("opponentteamName", T.StringType()),
        T.StructField("gameType", T.StringType()),
        T.StructField("win", T.IntegerType()),
        T.StructField("home", T.IntegerType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in _STAT_COLUMNS]
)

PLAYERS = T.StructType([
    T.StructField("personId", T.LongType()),
    T.StructField("firstName", T.StringType()),
    T.StructField("lastName", T.StringType()),
    T.StructField("birthdate", T.DateType()),
    T.StructField("height", T.DoubleType()),
    T.StructField("bodyWeight", T.DoubleType()),
    T.StructField("guard", T.BooleanType()),
    T.StructField("forward", T.BooleanType()),
    T.StructField("center", T.BooleanType()),
    T.StructField("draftYear", T.IntegerType()),
])

TEAMS = T.StructType([
    T.StructField("teamId", T.LongType()),
    T.StructField("abbreviation", T.StringType()),
    T.StructField("teamName", T.StringType()),
    T.StructField("simpleName", T.StringType()),
    T.StructField("location", T.StringType()),
])

SCHEDULE = T.StructType([
    T.StructField("gameId", T.LongType()),
    T.StructField("gameDateTimeEst", T.TimestampNTZType()),
    T.StructField("hometeamId", T.LongType()),
    T.StructField("awayteamId", T.LongType()),
    T.StructField("arenaName", T.StringType()),
    T.StructField("arenaCity", T.StringType()),
    T.StructField("gameLabel", T.StringType()),
])

INJURIES = T.StructType([
    T.StructField("DATE", T.DateType()),
    T.StructField("PLAYER", T.StringType()),
    T.StructField("TEAM", T.StringType()),
    T.StructField("STATUS", T.StringType()),
    T.StructField("REASON", T.StringType()),
])

ROSTER = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("is_active", T.BooleanType()),
    T.StructField("POSITION", T.StringType()),
])

PROFILES = T.StructType([
    T.StructField("full_name", T.StringType()),
    T.StructField("player_id", T.StringType()),
    T.StructField("image_url", T.StringType()),
    T.StructField("season_fp", T.DoubleType()),
    T.StructField("games_played", T.LongType()),
    T.StructField("avg_fp", T.DoubleType()),
    T.StructField("position", T.StringType()),
])

SCHEMAS = {
    "box_scores": BOX_SCORES,
    "players": PLAYERS,
    "teams": TEAMS,
    "schedule": SCHEDULE,
    "injuries": INJURIES,
    "roster": ROSTER,
    "profile_cache": PROFILES,
}

BOX_SCORE_COLUMNS = tuple(f.name for f in BOX_SCORES.fields)
STAT_COLUMNS = _STAT_COLUMNS


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name and cast each to its declared type.

    NaN in a floating column means "missing" in exported files; it becomes NULL
    so averages skip it instead of propagating it.
    """
    cols = []
    for field in schema.fields:
        c = F.col(f"`{field.name}`").cast(field.dataType)
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            c = F.nanvl(c, F.lit(None).cast(field.dataType))
        cols.append(c.alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` bound by name to its declared schema."""
    return conform(spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet"), SCHEMAS[name])


def _parsed(text: Column, kind: T.DataType) -> Column:
    """A CSV field as a value of its declared type; NULL if it is none."""
    if isinstance(kind, T.StringType):
        return text
    if isinstance(kind, T.BooleanType):
        # Exported flags are "True"/"False"/"1"/"0".
        return F.when(F.lower(text).isin("true", "1", "1.0"), True).when(F.lower(text).isin("false", "0", "0.0"), False)
    if isinstance(kind, T.TimestampNTZType):
        return text.try_cast("timestamp_ntz")
    if isinstance(kind, (T.LongType, T.IntegerType)):
        # A column with gaps is often exported as decimals: 2003.0.
        number = text.try_cast("decimal(38,10)")
        return F.coalesce(text.try_cast(kind), F.when(number == F.floor(number), number.try_cast(kind)))
    return text.try_cast(kind)


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read table ``name`` from CSV with a header line; a file or a folder of files.

    Columns are matched by their header names, and missing ones are NULL.  Quoted
    fields may hold commas, doubled quotes and line breaks, and backslashes and outer
    blanks stay as they are.  An empty field is NULL, quoted or not.  Because of the line
    breaks one task reads a whole file, so large exports should come in several.
    """
    raw = spark.read.options(header=True, multiLine=True, quote='"', escape='"', mode="PERMISSIVE", enforceSchema=False).csv(path)
    cols = []
    for field in SCHEMAS[name].fields:
        text = F.nullif(F.col(f"`{field.name}`"), F.lit("")) if field.name in raw.columns else F.lit(None).cast("string")
        cols.append(_parsed(text, field.dataType).alias(field.name))
    return conform(raw.select(*cols), SCHEMAS[name])


def read_json_array(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read table ``name`` from a JSON array of objects, such as the list of teams.

    One task reads a whole file, which suits dimensions; fields that are missing become NULL.
    """
    return conform(spark.read.schema(SCHEMAS[name]).option("multiLine", True).json(path), SCHEMAS[name])


def read_box_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "box_scores")


def read_players(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "players")


def read_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "teams")


def read_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "schedule")


def read_injuries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "injuries")


def read_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "roster")


def read_profile_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "profile_cache")
