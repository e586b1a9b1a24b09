"""Feed definitions: the format, schema and read options of each file-based dataset."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql.types import DateType, StringType, StructField, StructType

from feedwharf.functions.dates import ISO_DATE_PATTERN, TWO_DIGIT_YEAR_CUTOFF

Options = Mapping[str, str | bool | int]


@dataclass(frozen=True)
class Feed:
    """The file format and schema of a dataset.

    Attributes:
        name: Dataset name used in reports.
        file_format: ``"json"`` for JSON Lines, or ``"csv"``.
        schema: Declared schema, using the source field names. Loaded tables use lowercase names.
        date_pattern: Format pattern for all date fields.
        last_year: Cutoff year, the latest that a two-digit year can resolve to.
        options: Additional Spark reader and writer options, such as ``header`` or ``sep``.
        extras: Fields in ``schema`` that are parsed best-effort and never invalidate a record.
    """

    name: str
    file_format: str
    schema: StructType
    date_pattern: str = ISO_DATE_PATTERN
    last_year: int = TWO_DIGIT_YEAR_CUTOFF
    options: Options = field(default_factory=dict)
    extras: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if self.file_format not in ("json", "csv"):
            raise ValueError(f"a feed is 'json' or 'csv', not {self.file_format!r}")

    @property
    def columns(self) -> list[str]:
        """The lowercase column names used in the loaded table."""
        return [name.lower() for name in self.schema.names]

    @property
    def date_fields(self) -> list[str]:
        """The names of the date fields, as they appear in the source files."""
        return [f.name for f in self.schema if f.dataType == DateType()]

    @property
    def is_json(self) -> bool:
        return self.file_format == "json"

    @property
    def has_header(self) -> bool:
        return str(self.options.get("header", False)).lower() == "true"

    def with_options(self, **options: str | bool | int) -> Feed:
        """Return a copy with ``options`` merged in. ``dateFormat`` sets ``date_pattern``."""
        date_pattern = str(options.pop("dateFormat", self.date_pattern))
        return replace(
            self, date_pattern=date_pattern, options={**self.options, **options}
        )

    def with_extras(self, extra_fields: StructType) -> Feed:
        """Return a copy that includes undeclared fields added by upstream producers."""
        schema = StructType([*self.schema, *extra_fields])
        return replace(self, schema=schema, extras=(*self.extras, *extra_fields.names))

    def without_extras(self) -> Feed:
        declared_fields = [f for f in self.schema if f.name not in self.extras]
        return replace(self, schema=StructType(declared_fields), extras=())

    def without_free_text(self) -> Feed:
        """Return the feed without its string fields, which accept any value.

        CSV feeds are unchanged because their fields are positional. All-string feeds are also
        unchanged.
        """
        typed_fields = [f for f in self.schema if f.dataType != StringType()]
        return (
            replace(self, schema=StructType(typed_fields))
            if self.is_json and typed_fields
            else self
        )

    def requiring(self, *columns: str) -> Feed:
        """Return a copy with the given columns also marked non-nullable."""
        fields = [
            StructField(f.name, f.dataType, f.nullable and column not in columns)
            for column, f in zip(self.columns, self.schema)
        ]
        return replace(self, schema=StructType(fields))

    def with_text_for(self, field_names: Collection[str]) -> Feed:
        """Return a copy with the given fields typed as strings."""
        fields = [
            StructField(f.name, StringType()) if f.name in field_names else f
            for f in self.schema
        ]
        return replace(self, schema=StructType(fields))

    def with_dates_as_text(self) -> Feed:
        return self.with_text_for(self.date_fields)


# CSV options that escape embedded quotes by doubling them, and escape nothing else.
_DOUBLED_QUOTES = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

# Schemas and date patterns of the three source feeds.
CARS = Feed(
    name="cars",
    file_format="json",
    schema=StructType()
    .add("Name", "string")
    .add("Miles_per_Gallon", "double")
    .add("Cylinders", "long")
    .add("Displacement", "double")
    .add("Horsepower", "long")
    .add("Weight_in_lbs", "long")
    .add("Acceleration", "double")
    .add("Year", "date")
    .add("Origin", "string"),
)

MOVIES = Feed(
    name="movies",
    file_format="json",
    schema=StructType()
    .add("Title", "string")
    .add("US_Gross", "long")
    .add("Worldwide_Gross", "long")
    .add("US_DVD_Sales", "long")
    .add("Production_Budget", "long")
    .add("Release_Date", "date")
    .add("MPAA_Rating", "string")
    .add("Running_Time_min", "integer")
    .add("Distributor", "string")
    .add("Source", "string")
    .add("Major_Genre", "string")
    .add("Creative_Type", "string")
    .add("Director", "string")
    .add("Rotten_Tomatoes_Rating", "integer")
    .add("IMDB_Rating", "float")
    .add("IMDB_Votes", "integer"),
    date_pattern="d-MMM-yy",
)

STOCKS = Feed(
    name="stocks",
    file_format="csv",
    schema=StructType()
    .add("symbol", "string", nullable=False)
    .add("date", "date", nullable=False)
    .add("price", "float", nullable=False),
    date_pattern="MMM d yyyy",
    options={"header": True, "sep": ",", "nullValue": "", **_DOUBLED_QUOTES},
)

ALL_FEEDS = (CARS, MOVIES, STOCKS)

# Date patterns that upstream producers are known to use, in order of preference.
KNOWN_DATE_PATTERNS = (
    "yyyy-MM-dd",
    "dd-MM-yyyy",
    "d-MMM-yy",
    "dd MMM yy",
    "MMM d yyyy",
)

# CSV options that round-trip arbitrary text. Multiline CSV files are not splittable across tasks,
# so the number of records per file is capped.
FREE_TEXT_CSV: Options = {
    "header": True,
    "nullValue": "",
    "emptyValue": "",
    **_DOUBLED_QUOTES,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "lineSep": "\n",
    "multiLine": True,
    "maxRecordsPerFile": 1_000_000,
}

# Export formats for downstream consumers.
MOVIES_TSV = replace(
    MOVIES,
    file_format="csv",
    date_pattern="dd MMM yy",
    options={**FREE_TEXT_CSV, "sep": "\t"},
)
STOCKS_EXPORT = STOCKS.with_options(**FREE_TEXT_CSV).with_options(
    maxRecordsPerFile=5_000_000
)
