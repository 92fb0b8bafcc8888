"""Strict parsing of landed text: box scores and player profiles as JSON Lines, and shots as CSV.

Spark's built-in readers are too lenient for validation: they accept a numeric game id and
``2026-1-5`` as a date, ignore text after a JSON object, and repair stray quotes. Fields are
therefore parsed untyped, then validated against the schema, which also gives each rejected line a
reason.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from courtledger import schemas
from courtledger.functions.columns import aggregate_by_key, add_columns

BOX_FEED, SHOT_FEED = "box", "shots"
LINE_COLUMNS = ("arrival_no", "feed", "file_name", "line_text")

# Box-score field names as they appear in the source JSON, in schema order.
BOX_FIELDS = """
    game_date gameId teamTricode personId firstName familyName minutes
    points reboundsTotal assists steals blocks turnovers
    fieldGoalsMade fieldGoalsAttempted fieldGoalsPercentage
    threePointersMade threePointersAttempted threePointersPercentage
    freeThrowsMade freeThrowsAttempted freeThrowsPercentage
""".split()
_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', "
    "'columnNameOfCorruptRecord', 'unread')"
)

# Matches a JSON string with an optional trailing colon, or the text between two strings.
_JSON_TOKEN = r'(?s)"(?:[^"\\]++|\\.)*+"?(?:\s*+:)?|[^"]++'

_SHOT_HEADER = "GAME_ID,"
_CSV_FIELD = '(?:"(?:[^"]++|"")*+"|[^,"]*+)'
# SQL that splits a line into raw cells, or returns null if its quoting is invalid.
_CSV_CELLS = rf"""
    CASE WHEN NOT contains(line_text, '"') THEN split(line_text, ',')
         WHEN line_text || ',' RLIKE r'^(?:{_CSV_FIELD},)++\z'
         THEN regexp_extract_all(line_text || ',', r'({_CSV_FIELD}),') END
"""
_CSV_CELL_TEXT = """
    CASE WHEN cell IN ('', '""') THEN NULL
         WHEN startswith(cell, '"') THEN replace(substr(cell, 2, length(cell) - 2), '""', '"')
         ELSE cell END
"""

# SQL predicates, by declared type, that check whether a non-null ``value`` has that type.
_DATE_PATTERN = r"r'^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z'"
_IS_DATE = f"CAST(value AS STRING) RLIKE {_DATE_PATTERN} AND try_cast(value AS DATE) IS NOT NULL"
_JSON_TYPE_CHECKS = {
    "string": "schema_of_variant(value) IN ('STRING', 'VOID')",
    "bigint": "schema_of_variant(value) IN ('BIGINT', 'VOID')",
    "double": "schema_of_variant(value) RLIKE '^(DECIMAL|DOUBLE|BIGINT|VOID)'",
    "date": f"is_variant_null(value) OR {_IS_DATE}",
}
_CSV_TYPE_CHECKS = {
    "bigint": r"value RLIKE r'^[+-]?[0-9]+\z' AND try_cast(value AS BIGINT) IS NOT NULL",
    "date": _IS_DATE,
}


def _let(name: str, value: str, body: str) -> str:
    """Build a SQL let binding that evaluates ``value`` once and binds it to ``name`` in ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _with_nested_keys_numbered(line_sql: str) -> str:
    """Build SQL that makes a JSON line's nested object keys unique, in linear time.

    A variant can't hold an object with duplicate keys, so one would invalidate the line even if a
    later value for the field overrides it. Only lines that have such an object or are already
    malformed are rewritten, and their rejection reason is unchanged: every key is prefixed with
    its token index, then the top-level keys are restored.
    """
    numbered_token = """CASE WHEN NOT startswith(token, '"') THEN replace(token, "'", '!')
        WHEN endswith(token, ':') THEN concat('"', place, ':', substr(token, 2)) ELSE token END"""
    numbered_json = (
        f"array_join(transform(tokens, (token, place) -> {numbered_token}), '')"
    )
    outer_key_indices = f"transform(json_object_keys({numbered_json}), key -> int(split_part(key, ':', 1)))"
    gap_size = "place - 1 - nvl(get(places, n - 1), -1)"
    mask_segment = f"(place, n) -> array_append(array_repeat(false, {gap_size}), true)"
    outer_key_mask = _let(
        "places", outer_key_indices, f"flatten(transform(places, {mask_segment}))"
    )
    restored_tokens = f"transform(tokens, (token, place) -> IF(get(is_outer, place), token, {numbered_token}))"
    rewritten_json = _let(
        "tokens",
        f"regexp_extract_all({line_sql}, r'{_JSON_TOKEN}', 0)",
        _let("is_outer", outer_key_mask, f"array_join({restored_tokens}, '')"),
    )
    needs_rewrite = (
        f"contains(substr({line_sql}, 2), '{{') AND try_parse_json({line_sql}) IS NULL"
    )
    return f"IF({needs_rewrite}, {rewritten_json}, {line_sql})"


def read_text_folder(
    spark: SparkSession, paths: str | list[str], feed: str
) -> DataFrame:
    """Read text lines from a folder or list of files, adding a per-file ``line_no``.

    ``arrival_no`` orders lines by landing time, file and line, so it is not stable if files change.
    """
    lines_df = spark.read.text(paths, recursiveFileLookup=True).selectExpr(
        "_metadata.file_modification_time AS landed_at",
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS row_id",
        "value AS line_text",
    )
    # Row ids are consecutive within an input split. There is one row per split here, so the window
    # for the running total is no larger than the file listing itself.
    split_key = ["landed_at", "file_name", "split_start"]
    offsets_df = aggregate_by_key(
        lines_df, split_key, {"size": "count(1)", "last_id": "max(row_id)"}
    ).selectExpr(
        *split_key,
        f"sum(size) OVER (ORDER BY {', '.join(split_key)}) - last_id AS shift",
        "sum(size) OVER (PARTITION BY file_name ORDER BY split_start) - last_id AS shift_in_file",
    )
    return lines_df.join(offsets_df, split_key, "left").select(
        F.expr("row_id + shift AS arrival_no"),
        "landed_at",
        F.lit(feed).alias("feed"),
        "file_name",
        F.expr("row_id + shift_in_file AS line_no"),
        "line_text",
    )


def get_data_lines(lines_df: DataFrame) -> DataFrame:
    """Drop blank lines, CSV headers and duplicate deliveries."""
    is_header = f"feed = '{SHOT_FEED}' AND startswith(line_text, '{_SHOT_HEADER}')"
    data_lines_df = lines_df.filter(f"trim(line_text) <> '' AND NOT ({is_header})")
    return data_lines_df.selectExpr(*LINE_COLUMNS).distinct()


def _validate_json_lines(
    lines_df: DataFrame, schema: StructType, json_names: Sequence[str], key: str
) -> DataFrame:
    """Parse and validate JSON lines. ``json_names`` gives each schema field's source name."""
    variant_fields = ", ".join(f"{name} variant" for name in json_names)
    wrapper_schema = (
        f"items array<struct<{variant_fields}, closing_mark string>>, unread string"
    )
    # The parser reaches the sentinel only if the line is exactly one complete JSON value.
    sentinel = "CAST(xxhash64(line_text) AS STRING)"
    line_sql = _with_nested_keys_numbered("line_text")
    wrapped_json = f"""concat('{{"items":[', {line_sql}, ',{{"closing_mark":', {sentinel}, '}}]}}')"""
    parsed_df = _parse_lines(
        lines_df, f"from_json({wrapped_json}, '{wrapper_schema}', {_JSON_OPTIONS})"
    )
    record = "get(parsed.items, 0)"
    has_sentinel = (
        f"size(parsed.items) = 2 AND get(parsed.items, 1).closing_mark = {sentinel}"
    )
    field_exprs = dict(
        zip(schema, (f"{record}.{name}" for name in json_names), strict=True)
    )
    return _with_rejection_reason(
        parsed_df,
        field_exprs,
        malformed=f"({has_sentinel} AND {record} IS NOT NULL) IS NOT TRUE",
        mistyped=f"parsed.unread IS NOT NULL OR {_type_mismatch_sql(field_exprs, _JSON_TYPE_CHECKS)}",
        has_key=key,
    )


def validate_box_lines(lines_df: DataFrame) -> DataFrame:
    """Parse box-score lines into typed columns, setting ``reason`` on invalid lines."""
    box_lines_df = get_data_lines(lines_df.filter(f"feed = '{BOX_FEED}'"))
    has_key = "gameid IS NOT NULL AND game_date IS NOT NULL"
    return _validate_json_lines(box_lines_df, schemas.BOX_LINE, BOX_FIELDS, has_key)


def validate_profile_lines(lines_df: DataFrame) -> DataFrame:
    """Parse player profile lines into typed columns, setting ``reason`` on invalid lines.

    The requested ``player_id`` is renamed to ``asked_id``. A profile for a different player is
    rejected as ``missing_key``. Blank lines and duplicate deliveries are dropped.
    """
    profile_lines_df = lines_df.filter("trim(line_text) <> ''").selectExpr(
        "arrival_no", "player_id AS asked_id", "line_text"
    )
    has_key = "player_id = coalesce(asked_id, player_id)"
    return _validate_json_lines(
        profile_lines_df.distinct(),
        schemas.PROFILE_LINE,
        schemas.PROFILE_LINE.names,
        has_key,
    )


def validate_shot_lines(lines_df: DataFrame) -> DataFrame:
    """Parse shot lines into typed columns, setting ``reason`` on invalid lines."""
    shot_lines_df = get_data_lines(lines_df.filter(f"feed = '{SHOT_FEED}'"))
    field_exprs = {
        field: f"get(parsed, {index})" for index, field in enumerate(schemas.SHOT_LINE)
    }
    return _with_rejection_reason(
        _parse_lines(
            shot_lines_df, f"transform({_CSV_CELLS}, cell -> {_CSV_CELL_TEXT})"
        ),
        field_exprs,
        malformed=f"parsed IS NULL OR size(parsed) <> {len(field_exprs)}",
        mistyped=_type_mismatch_sql(field_exprs, _CSV_TYPE_CHECKS),
        has_key="game_id IS NOT NULL AND game_date IS NOT NULL",
    )


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each line with its feed's schema, setting ``reason`` on invalid lines."""
    unknown_feed_df = get_data_lines(
        lines_df.filter(f"feed NOT IN ('{BOX_FEED}', '{SHOT_FEED}')")
    )
    return (
        validate_box_lines(lines_df)
        .unionByName(validate_shot_lines(lines_df), allowMissingColumns=True)
        .unionByName(
            add_columns(unknown_feed_df, {"reason": "'unknown_feed'"}),
            allowMissingColumns=True,
        )
    )


def box_records(checked: DataFrame) -> DataFrame:
    """Return the box-score records that passed validation."""
    valid_df = checked.filter(f"feed = '{BOX_FEED}' AND reason IS NULL")
    return valid_df.selectExpr(*schemas.BOX_RECORDS.names)


def shot_records(checked: DataFrame) -> DataFrame:
    """Return the shot records that passed validation."""
    valid_df = checked.filter(f"feed = '{SHOT_FEED}' AND reason IS NULL")
    return valid_df.selectExpr(*schemas.SHOT_RECORDS.names)


def rejected_lines(checked: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with their raw text and rejection reason."""
    invalid_df = checked.filter("reason IS NOT NULL")
    return invalid_df.selectExpr(*schemas.QUARANTINE.names)


def read_box_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the valid records from a folder of JSON Lines box-score files."""
    return box_records(validate_box_lines(read_text_folder(spark, folder, BOX_FEED)))


def read_shot_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the valid records from a folder of CSV shot files."""
    return shot_records(validate_shot_lines(read_text_folder(spark, folder, SHOT_FEED)))


def _parse_lines(lines_df: DataFrame, parse_sql: str) -> DataFrame:
    """Add a ``parsed`` column via a generator so downstream filters can't repeat the parsing."""
    return add_columns(lines_df, {"parsed": f"explode(array({parse_sql}))"})


def _type_mismatch_sql(
    field_exprs: Mapping[StructField, str], type_checks: Mapping[str, str]
) -> str:
    """Build a SQL predicate that is true if any field's value doesn't match its declared type.

    One loop per type, not one check per field, keeps the generated code small enough for the JIT.
    """

    def join_exprs(type_name: str) -> str:
        exprs = (
            sql
            for field, sql in field_exprs.items()
            if field.dataType.simpleString() == type_name
        )
        return ", ".join(exprs)

    return " OR ".join(
        f"exists(array({join_exprs(type_name)}), value -> value IS NOT NULL AND NOT ({check}))"
        for type_name, check in type_checks.items()
        if join_exprs(type_name)
    )


def _with_rejection_reason(
    parsed_df: DataFrame,
    field_exprs: Mapping[StructField, str],
    malformed: str,
    mistyped: str,
    has_key: str,
) -> DataFrame:
    cast_exprs = {
        field.name: f"try_cast({sql} AS {field.dataType.simpleString()})"
        for field, sql in field_exprs.items()
    }
    reason_sql = f"""
        CASE WHEN {malformed} THEN 'malformed'
             WHEN {mistyped} THEN 'bad_value'
             WHEN ({has_key}) IS NOT TRUE THEN 'missing_key' END
    """
    return add_columns(parsed_df, cast_exprs).selectExpr(
        *parsed_df.columns[:-1], f"{reason_sql} AS reason", *cast_exprs
    )
