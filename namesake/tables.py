"""Registry table definitions: columns, types, keys and length limits."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The fields of a raw source record, in file order.
RAW_COLUMNS = (
    "knumber",
    "applicant",
    "contact",
    "street1",
    "street2",
    "city",
    "state",
    "country_code",
    "zip",
    "postal_code",
    "datereceived",
    "decisiondate",
    "decision",
    "reviewadvisecomm",
    "productcode",
    "stateorsumm",
    "classadvisecomm",
    "sspindicator",
    "type",
    "thirdparty",
    "expeditedreview",
    "devicename",
)
APPLICANT_COLUMNS = (
    "applicant",
    "street1",
    "street2",
    "city",
    "state",
    "countrycode",
    "zipcode",
    "postalcode",
)
PERSON_COLUMNS = (*APPLICANT_COLUMNS, "contact")
ZONE_COLUMNS = ("state", "countrycode")
REQUEST_COLUMNS = (
    "knumber",
    "datereceived",
    "decisiondate",
    "decision",
    "reviewadvisecomm",
    "productcode",
    "stateorsumm",
    "classadvisecomm",
    "devicetype",
    "thirdparty",
    "expeditedreview",
    "devicename",
)
WIDE_COLUMNS = (
    "knumber",
    "applicant",
    "contact",
    *APPLICANT_COLUMNS[1:],
    *REQUEST_COLUMNS[1:],
)
DATE_COLUMNS = ("datereceived", "decisiondate")
FLAG_COLUMNS = ("thirdparty", "expeditedreview")
# Flags an index entry as a retraction, which cancels an identical entry.
WITHDRAWN = "withdrawn"

# The maximum length that the database allows for each text column, in code points.
MAX_LENGTHS = {
    "applicant": 128,
    "street1": 128,
    "street2": 128,
    "city": 128,
    "state": 2,
    "countrycode": 2,
    "zipcode": 16,
    "postalcode": 16,
    "contact": 64,
    "knumber": 16,
    "decision": 4,
    "reviewadvisecomm": 2,
    "productcode": 3,
    "stateorsumm": 9,
    "classadvisecomm": 2,
    "devicetype": 11,
    "devicename": 512,
}

_ID_COLUMNS = (
    "applicantid",
    "applicantid1",
    "applicantid2",
    "stored_applicantid",
    "uapplicantid",
    "old_uapplicantid",
    "contactid",
    "ucontactid",
    "companyid",
    "requestid",
    "feedid",
    "merged_feedid",
    "reviewid",
    "flat_applicantid",
    "profileid",
    "token",
)
_COUNT_COLUMNS = (
    "record_no",
    "copies",
    "versions",
    "entry_count",
    "row_count",
    "unknown_applicant_rows",
    "late_rows",
    "uses",
    "length",
    "company_count",
)

# A column has the same type in every table. Unlisted columns default to StringType.
_COLUMN_TYPES = {
    **dict.fromkeys(_ID_COLUMNS + _COUNT_COLUMNS, LongType()),
    **dict.fromkeys((*DATE_COLUMNS, "decision_month"), DateType()),
    **dict.fromkeys(
        (*FLAG_COLUMNS, "same_company", "created", WITHDRAWN), BooleanType()
    ),
    **dict.fromkeys(("arrived_at", "landed_at", "reviewed_at"), TimestampNTZType()),
    "member_no": IntegerType(),
    **dict.fromkeys(("value", "probability"), DoubleType()),
    **dict.fromkeys(("content", "row_digest"), BinaryType()),
    **dict.fromkeys(
        ("reasons", "name_tokens", "address_tokens"), ArrayType(StringType())
    ),
}


@dataclass(frozen=True)
class Table:
    """A table definition.

    Attributes:
        name: the table name in a warehouse or database.
        key: the primary key columns, if any.
        not_null: the non-nullable columns other than the primary key.
        parents: the tables referenced by foreign keys. A foreign key has the same name as its parent's primary key.
        exported_as: the table name in a Parquet export, if different.
        texts: the columns stored as raw strings, regardless of their type in other tables.
        partitioned_by: the column that a warehouse hash-partitions the table by, for selective key lookups.
        filtered: whether each write also stores a Bloom filter on the partition column.
    """

    name: str
    columns: tuple[str, ...]
    key: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()
    parents: tuple[Table, ...] = ()
    exported_as: str | None = None
    texts: tuple[str, ...] = ()
    partitioned_by: str | None = None
    filtered: bool = False

    @property
    def export_name(self) -> str:
        return self.exported_as or self.name

    @property
    def id(self) -> str:
        """The first column of the primary key."""
        return self.key[0]

    @property
    def required(self) -> tuple[str, ...]:
        return self.key + self.not_null

    @property
    def lengths(self) -> dict[str, int]:
        return {name: MAX_LENGTHS[name] for name in self.columns if name in MAX_LENGTHS}

    @property
    def schema(self) -> StructType:
        types = {
            name: data_type
            for name, data_type in _COLUMN_TYPES.items()
            if name not in self.texts
        }
        return StructType(
            [
                StructField(
                    name,
                    types.get(name, StringType()),
                    nullable=name not in self.required,
                )
                for name in self.columns
            ]
        )

    def with_columns(self, *columns: str) -> Table:
        """Return a copy of the definition with extra columns, which read as null for rows written without them."""
        return replace(self, columns=self.columns + columns)

    def empty(self, spark: SparkSession) -> DataFrame:
        # limit(0) tells the optimiser that the relation is empty, so it can eliminate joins against it.
        return spark.createDataFrame([], self.schema).limit(0)

    def conform(self, df: DataFrame) -> DataFrame:
        """Project and cast ``df`` to the table schema. A null in a required column fails the write."""
        expressions = []
        for field in self.schema:
            quoted_name = "`{}`".format(field.name.replace("`", "``"))
            expr = f"CAST({quoted_name} AS {field.dataType.simpleString()})"
            if not field.nullable:
                expr = f"coalesce({expr}, raise_error('{self.name}.{field.name} may not be null'))"
            expressions.append(f"{expr} AS {quoted_name}")
        return df.selectExpr(*expressions)


# Source data published by the registry.
_FILE_COLUMNS = ("file_name", "series", "landed_at", "content")
ZIP_ARCHIVES = Table("zip_archives", _FILE_COLUMNS, key=("file_name",))
TEXT_FILES = Table("text_files", _FILE_COLUMNS, key=("file_name",))
SOURCE_GROUPS = Table("source_groups", ("group_name", "series"))
RAW_SUBMISSIONS = Table("raw_submissions", RAW_COLUMNS, texts=RAW_COLUMNS)
FEED = Table(
    "feed_submissions",
    ("feedid", "arrived_at", *RAW_COLUMNS),
    not_null=("feedid", "arrived_at"),
    texts=RAW_COLUMNS,
)

# The normalised database.
APPLICANT = Table(
    "applicant",
    ("applicantid", *APPLICANT_COLUMNS),
    key=("applicantid",),
    not_null=("applicant",),
    exported_as="applicants",
)
CONTACT = Table(
    "contact",
    ("contactid", "contact", "applicantid"),
    key=("contactid",),
    parents=(APPLICANT,),
    exported_as="contacts",
)
REQUEST = Table(
    "pmn_request",
    ("requestid", *REQUEST_COLUMNS, "applicantid", "contactid"),
    key=("requestid",),
    not_null=("knumber", "decision", "reviewadvisecomm"),
    parents=(APPLICANT, CONTACT),
    exported_as="requests",
)
# In load order: each table has foreign keys only to the tables before it.
REGISTRY = (APPLICANT, CONTACT, REQUEST)

# Legacy denormalised schema, which stores the contact on the applicant row.
FLAT_APPLICANT = Table(
    "flat_applicants", ("applicantid", *PERSON_COLUMNS), key=("applicantid",)
)

PAIR_REVIEWS = Table(
    "pair_reviews",
    ("reviewid", "applicantid1", "applicantid2", "same_company", "reviewed_at"),
    key=("reviewid",),
)

# Cleaning outputs.
SUBMISSIONS = Table("submissions", WIDE_COLUMNS)
QUARANTINE = Table("quarantine", (*RAW_COLUMNS, "reasons"), texts=RAW_COLUMNS)
FEED_QUARANTINE = Table(
    "feed_quarantine", (*FEED.columns, "reasons"), key=("feedid",), texts=RAW_COLUMNS
)
REJECTED_INPUT = Table(
    "set_aside", ("file_name", "problem", "member_no", "record_no", "line")
)

# Company entity resolution outputs.
SIMILARITY = Table(
    "applicant_similarity",
    ("applicantid1", "applicantid2", "stype", "value"),
    key=("applicantid1", "applicantid2"),
    not_null=("stype", "value"),
)
LABELS = Table(
    "company_labels",
    ("applicantid", "uapplicantid"),
    key=("applicantid",),
    not_null=("uapplicantid",),
)
CANONICAL_APPLICANT = Table(
    "uapplicant", ("uapplicantid", *APPLICANT_COLUMNS), key=("uapplicantid",)
)
RESOLVED_APPLICANT = Table(
    "applicant2",
    (*APPLICANT.columns, "uapplicantid"),
    key=("applicantid",),
    not_null=("uapplicantid",),
)
RESOLVED_REQUEST = Table(
    "pmn_request2",
    ("requestid", *REQUEST_COLUMNS, "contactid", "applicantid", "uapplicantid"),
    key=("requestid",),
)
RESOLUTION_TABLES = (
    SIMILARITY,
    CANONICAL_APPLICANT,
    RESOLVED_APPLICANT,
    RESOLVED_REQUEST,
)
