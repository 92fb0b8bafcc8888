"""Readers for landed feed responses and other inputs, using explicit schemas."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from courtledger import schemas
from courtledger.sources.folders import Folder, list_files

_SCHEMAS = {
    "scoreboard_feed": schemas.SCOREBOARD_FEED,
    "box_feed": schemas.BOX_FEED,
    "summary_feed": schemas.SUMMARY_FEED,
    "shot_feed": schemas.SHOT_FEED,
    "profile_feed": schemas.PROFILE_FEED,
    "rating_feed": schemas.RATING_FEED,
    "landed_lines": schemas.LANDED_LINES,
    "league_teams": schemas.LEAGUE_TEAMS,
    "page_selections": schemas.PAGE_SELECTIONS,
}

# Reader options by file format. A malformed record fails the read instead of being parsed as
# nulls, unless the caller requests corrupt records in order to report them, as the load jobs do.
_FORMATS = {
    "parquet": {},
    "orc": {},
    "json": {"mode": "FAILFAST"},
    "csv": {"mode": "FAILFAST", "header": True, "enforceSchema": False, "escape": '"'},
}
_TEXT_FORMATS = ("json", "csv")
_CORRUPT_RECORD_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "unread"}
_FILE_METADATA_COLUMNS = (
    "_metadata.file_path AS file_name",
    "_metadata.file_modification_time AS file_time",
)


def _with_corrupt_record_column(schema: StructType) -> StructType:
    return StructType(list(schema)).add("unread", "string")


@dataclass(frozen=True)
class Feeds:
    """A landing folder with one file or folder per feed, named ``<feed>.<format>``.

    A DataFrame in ``given`` overrides that feed's files.
    """

    spark: SparkSession
    root: str
    given: Mapping[str, DataFrame] = field(default_factory=dict, compare=False)

    def read(self, name: str) -> DataFrame:
        """Read all landed rows of a feed. Schema fields missing from the source are null."""
        if name in self.given:
            return self.given[name]
        path, file_format = self._locate(name)
        return self.spark.read.load(
            path, file_format, _SCHEMAS[name], **_FORMATS[file_format]
        )

    def is_text(self, name: str) -> bool:
        """Return whether the feed is read from JSON or CSV, which may have malformed lines."""
        return name not in self.given and self._locate(name)[1] in _TEXT_FORMATS

    def files(self, name: str) -> DataFrame:
        """List a feed's files using ``list_files``."""
        return list_files(self.spark, self._locate(name)[0])

    def read_leniently(self, name: str, paths: list[str]) -> DataFrame:
        """Read the given text feed files in permissive mode, keeping corrupt lines in ``unread``.

        Each row also includes its source ``file_name`` and that file's landing time, ``file_time``.
        """
        feed_path, file_format = self._locate(name)
        options = _FORMATS[file_format] | _CORRUPT_RECORD_OPTIONS
        if not Folder(self.spark, feed_path).is_file:
            # Subfolders of the feed may encode partition values, such as the date.
            options["basePath"] = feed_path
        df = self.spark.read.load(
            paths, file_format, _with_corrupt_record_column(_SCHEMAS[name]), **options
        )
        return df.selectExpr("*", *_FILE_METADATA_COLUMNS)

    def stream(
        self, name: str, files_per_batch: int | None = None, lenient: bool = False
    ) -> DataFrame:
        """Read a feed as a stream that processes each landed file once.

        With ``lenient``, a text feed is parsed as in ``read_leniently``.
        """
        _, file_format = self._locate(name)
        # Spark streams a plain path only if it is a folder, but a glob can also match a file.
        pattern = f"{self.root}/{name}[.]{file_format}"
        schema = _SCHEMAS[name]
        if not (lenient and file_format in _TEXT_FORMATS):
            return stream_files(
                self.spark, pattern, schema, file_format, files_per_batch
            )
        stream_df = stream_files(
            self.spark,
            pattern,
            _with_corrupt_record_column(schema),
            file_format,
            files_per_batch,
            **_CORRUPT_RECORD_OPTIONS,
        )
        return stream_df.selectExpr("*", *_FILE_METADATA_COLUMNS)

    def read_standings(self) -> DataFrame:
        """Read the known columns present in the standings feed, with lowercase names."""
        path, file_format = self._locate("standings_feed")
        raw_df = self.spark.read.load(
            path, file_format, mergeSchema=True, **_FORMATS[file_format]
        )
        normalized_df = raw_df.toDF(*(name.lower() for name in raw_df.columns))
        return normalized_df.selectExpr(
            *(
                f"CAST({column.name} AS {column.dataType.simpleString()}) AS {column.name}"
                for column in schemas.STANDINGS_FEED
                if column.name in normalized_df.columns
            )
        )

    def _locate(self, name: str) -> tuple[str, str]:
        folder = Folder(self.spark, self.root)
        for file_format in _FORMATS:
            if folder.has(f"{name}.{file_format}"):
                return f"{self.root}/{name}.{file_format}", file_format
        raise FileNotFoundError(f"{self.root} has no {name} as {', '.join(_FORMATS)}")


def stream_files(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
    **options: str,
) -> DataFrame:
    """Stream the files that land in a folder, oldest first."""
    reader = spark.readStream.format(file_format).schema(schema)
    reader = reader.options(**_FORMATS[file_format] | options)
    # By default, Spark ignores files more than a week older than the newest one.
    reader = reader.option("maxFileAge", "36500d")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(folder)
