"""Raw JSON text lines (the push feed) to flat viewing records, or to a quarantine.

Each line is parsed once into Spark's ``VARIANT`` type (``try_parse_json``),
which keeps JSON types, so the declared envelope types can be enforced
exactly: a field is taken when its JSON value has the declared type and is
NULL otherwise, while the other fields survive.  ``TotalDuration`` must be a
JSON integer (``"600"``, ``"abc"`` and ``600.0`` are not); the other fields
must be JSON strings.  Extra and reordered fields do not matter.

Lines that are empty, truncated or not a JSON object yield no record.
:func:`classify_log_lines` gives every line a rejection reason or none, so a
caller can route lines to the records table and the quarantine without
losing or duplicating any.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewlog.functions.dates import log_date_of
from viewlog.functions.keys import strip_white_space

# Rejection reasons, in the order they are tested.
NOT_JSON = "not_json"
NO_SOURCE = "no_source"
NO_CONTRACT = "no_contract"
BAD_DURATION = "bad_duration"

# Variant type names of JSON integers that fit a BIGINT.
_INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")

PARSED_COLUMNS = ("file_path", "line_no", "record_id", "contract", "mac", "duration", "app_name", "log_date")


def _field(doc: Column, path: str) -> Column:
    return F.try_variant_get(doc, path, "variant")


def _kind(value: Column) -> Column:
    """JSON type of a variant value: STRING, BIGINT, OBJECT<...>, VOID (JSON null); NULL when absent."""
    return F.schema_of_variant(value)


def _string(doc: Column, path: str) -> Column:
    value = _field(doc, path)
    return F.when(_kind(value) == F.lit("STRING"), F.try_variant_get(value, "$", "string"))


def _integer(doc: Column, path: str) -> Column:
    value = _field(doc, path)
    return F.when(_kind(value).isin(*_INTEGER_KINDS), F.try_variant_get(value, "$", "bigint"))


LINE_END = "end of log line"
# Session setting that lets a JSON object repeat a key; the last value counts.
REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"


def _document(lines: DataFrame) -> Column:
    """The one JSON value on each line as a variant, or NULL; lets objects repeat a key in this session."""
    lines.sparkSession.conf.set(REPEATED_KEYS, "true")
    # The parser stops after one value.  Inside an array that ends in a known mark, anything else on the line shows.
    row = F.try_parse_json(F.concat(F.lit("["), "line", F.lit(f',"{LINE_END}"]')))
    alone = F.try_variant_get(row, "$[1]", "string") == LINE_END
    return F.when(alone, F.try_variant_get(row, "$[0]", "variant"))


def _is_object(document: Column) -> Column:
    return F.coalesce(document.isNotNull() & F.col("line").rlike(r"^[ \t\r\n]*\{"), F.lit(False))


def json_contract(lines: DataFrame) -> tuple[Column, Column]:
    """Whether each line is one JSON object, and the ``Contract`` string in its ``_source``, else NULL."""
    document = _document(lines)
    return _is_object(document), _string(document, "$._source.Contract")


def classify_log_lines(lines: DataFrame) -> DataFrame:
    """Every line with its parsed fields and ``reason`` (NULL when accepted).

    Reasons, first that applies: ``not_json`` (empty, truncated, or not a JSON
    object), ``no_source`` (``_source`` absent, null or not an object),
    ``no_contract`` (``Contract`` absent, null, not a string, or blank),
    ``bad_duration`` (``TotalDuration`` present, not null, not a JSON integer).
    Payload fields of a line without an object ``_source`` are NULL.
    """
    staged = lines.select("file_path", "line_no", "line", _document(lines).alias("_doc"))
    d = F.col("_doc")
    source_kind = _kind(_field(d, "$._source"))
    duration_kind = _kind(_field(d, "$._source.TotalDuration"))
    is_object = _is_object(d)
    has_source = F.coalesce(source_kind.startswith(F.lit("OBJECT")), F.lit(False))
    contract = _string(d, "$._source.Contract")
    fields = staged.select(
        "file_path",
        "line_no",
        "line",
        is_object.alias("_is_object"),
        has_source.alias("_has_source"),
        duration_kind.alias("_duration_kind"),
        _string(d, "$._id").alias("record_id"),
        contract.alias("contract"),
        _string(d, "$._source.Mac").alias("mac"),
        _integer(d, "$._source.TotalDuration").alias("duration"),
        _string(d, "$._source.AppName").alias("app_name"),
        log_date_of(F.col("file_path")).alias("log_date"),
    )
    blank = strip_white_space(F.col("contract")) == F.lit("")
    reason = (
        F.when(~F.col("_is_object"), F.lit(NOT_JSON))
        .when(~F.col("_has_source"), F.lit(NO_SOURCE))
        .when(F.col("contract").isNull() | blank, F.lit(NO_CONTRACT))
        .when(
            F.col("_duration_kind").isNotNull()
            & (F.col("_duration_kind") != F.lit("VOID"))
            & ~F.col("_duration_kind").isin(*_INTEGER_KINDS),
            F.lit(BAD_DURATION),
        )
    )
    return fields.select(
        "file_path",
        "line_no",
        "line",
        "_is_object",
        *PARSED_COLUMNS[2:],
        reason.alias("reason"),
    )


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Flat, dated records of every line that is a JSON object (wrongly typed fields NULL)."""
    return classify_log_lines(lines).where(F.col("_is_object")).select(*PARSED_COLUMNS)


def accepted_lines(classified: DataFrame) -> DataFrame:
    """Records of the lines :func:`classify_log_lines` accepted."""
    return classified.where(F.col("reason").isNull()).select(*PARSED_COLUMNS)


def quarantined_lines(classified: DataFrame) -> DataFrame:
    """Rejected lines with their reason, the line copied unchanged."""
    return classified.where(F.col("reason").isNotNull()).select("file_path", "line_no", "reason", "line")
