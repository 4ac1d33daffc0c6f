"""Decode landed responses and parse their XML envelopes with Spark's own XML reader.

An envelope is any root element whose direct ``data`` children are dataset blocks::

    <document>
      <data id="boards">
        <metadata><columns><column name="id"/><column name="title"/></columns></metadata>
        <rows><row id="1" title="Main board"/></rows>
      </data>
    </document>

Parsing happens once per document inside ``from_xml`` (JVM, whole-stage friendly). The parse is
PERMISSIVE with a corrupt-record field, so a malformed body marks its own row instead of failing
the job. Every wrapper (``metadata``, ``columns``, ``rows``) is declared as an array so that
repeated wrappers are all read in order, and ``data`` nested deeper than the root's children is
never matched. Row values are attributes, so the row struct holds one ``_<name>`` field per
wanted column; its names come from the caller, or from the distinct headers of a first pass.

Everything per document (block inventory, validation rules, winning blocks) is computed with
higher-order array functions on the parsed struct: no shuffle is needed until rows leave their
document.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import lru_cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bronzelake.functions.urls import is_ok_status
from bronzelake.sources.feed import spread_documents

CORRUPT = "_corrupt_record"
ATTRIBUTE = "@"
XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    # Attribute values keep their edge spaces.
    "ignoreSurroundingSpaces": "false",
    # Row text must never fill a column that happens to be named VALUE.
    "valueTag": "#text",
    # No element name can start with this character, so child elements never pass for attributes.
    "attributePrefix": ATTRIBUTE,
}
# A dataset id must be usable as a directory name.
DATASET_ID = r"^[A-Za-z0-9][A-Za-z0-9_.-]*\z"
# The partition column of the lake; a header may not declare it.
RESERVED_COLUMN = "load_date"
# The charset named by the XML declaration at the start of a document.
_DECLARED_CHARSET = r"""^\x{FEFF}?\s*<\?xml[^>]*?encoding\s*=\s*["']([A-Za-z0-9._:-]+)["']"""
_UTF8_MARK = "\u00ef\u00bb\u00bf"  # the byte order mark, read byte by byte
# What a document in UTF-16 starts with: a byte order mark, or "<" in two bytes.
_WIDE_STARTS = ("FEFF", "FFFE", "003C", "3C00")
_UTF_16 = r"^utf-?16"
# The start tag of the root element, after declarations and comments, unless it also ends the element.
_ROOT_START = (
    r"""(?s)^(?:\s|\x{FEFF}|<\?.*?\?>|<!--.*?-->|<![A-Z][^>\[]*(?:\[.*?\])?[^>]*>)*+"""
    r"""<([^\s/>!?]+)(?:\s+[^\s=>]+\s*=\s*(?:"[^">]*"|'[^'>]*'))*\s*>"""
)
# The XML and document type declarations, which only stand before the root element.
_DECLARATIONS = r"(?s)^\x{FEFF}?\s*(?:<\?xml\s.*?\?>)?(?:\s|<!--.*?-->)*(?:<!DOCTYPE[^>\[]*(?:\[.*?\])?[^>]*>)?"
# Reads a document put inside another element: all elements and text found at its top.
_TOP_LEVEL = "`*` array<string>, `#text` string, _corrupt_record string"
# Placeholder row field when only the number of rows matters. No attribute can carry this name.
_COUNT_ONLY = "#row"

# Quarantine reasons, in the order the rules are checked.
REASONS = ("status", "empty", "malformed", "dataset_id", "column_name", "reserved_column", "no_header")


def row_struct(names: Iterable[str]) -> T.StructType:
    fields = [T.StructField(ATTRIBUTE + n, T.StringType()) for n in dict.fromkeys(names)]
    if not fields:
        fields = [T.StructField(_COUNT_ONLY, T.StringType())]
    return T.StructType(fields)


def envelope_schema(row_names: Iterable[str] = ()) -> T.StructType:
    column = T.StructType([T.StructField(ATTRIBUTE + "name", T.StringType())])
    columns = T.StructType([T.StructField("column", T.ArrayType(column))])
    metadata = T.StructType([T.StructField("columns", T.ArrayType(columns))])
    rows = T.StructType([T.StructField("row", T.ArrayType(row_struct(row_names)))])
    block = T.StructType([
        T.StructField(ATTRIBUTE + "id", T.StringType()),
        T.StructField("metadata", T.ArrayType(metadata)),
        T.StructField("rows", T.ArrayType(rows)),
    ])
    return T.StructType([
        T.StructField("data", T.ArrayType(block)),
        T.StructField(CORRUPT, T.StringType()),
    ])


# ---------------------------------------------------------------------------------------------
# Decoding
# ---------------------------------------------------------------------------------------------

def _starts_wide(body: Column) -> Column:
    return F.hex(F.substring(body, 1, 2)).isin(*_WIDE_STARTS)


def declared_charset(body: Column) -> Column:
    """Lower-cased encoding of the XML declaration; without one utf-8, or utf-16 if the bytes show it;
    null for a null body."""

    def as_bytes(part: Column) -> Column:
        # In UTF-16, every second byte of the declaration is zero. A pattern with alternatives that may match
        # anywhere would be tried at every byte, so byte order marks have one of their own.
        text = F.regexp_replace(F.decode(part, "ISO-8859-1"), "^(?:\\x{00FE}\\x{00FF}|\\x{00FF}\\x{00FE})", "")
        return F.regexp_replace(F.replace(text, F.lit("\0"), F.lit("")), "^" + _UTF8_MARK, "")

    def named(start: Column) -> Column:
        unfinished = start.contains("<?xml") & ~start.contains("?>")
        head = F.when(unfinished, F.substring_index(as_bytes(body), "?>", 1)).otherwise(start)
        return F.lower(F.regexp_extract(head, _DECLARED_CHARSET, 1))

    unnamed = F.when(_starts_wide(body), "utf-16").otherwise("utf-8")
    # As elements of an array, the start and the name are computed once and not at every mention.
    found = F.transform(F.array(as_bytes(F.substring(body, 1, 1024))), named)
    charset = F.transform(found, lambda name: F.when(name == "", unnamed).otherwise(name))
    return F.when(body.isNull(), F.lit(None).cast("string")).otherwise(F.get(charset, F.lit(0)))


@lru_cache(maxsize=1)
def _known_charsets() -> str:
    """All charset names and aliases that executors can decode, lower-case, each between two spaces."""
    charsets = SparkSession.active().sparkContext._jvm.java.nio.charset.Charset.availableCharsets().values()
    names = {n for c in charsets for n in (c.name(), *c.aliases())}
    return f" {' '.join(sorted(names)).lower()} "


def decode_body(body: Column, charset: Column) -> tuple[Column, Column]:
    """(text, ok): the body decoded with its charset, and whether its bytes were valid in it.

    UTF-8 is validated byte for byte. In any other charset, bytes without a character show as the
    replacement character. A charset that is not known, or one that the bytes contradict (UTF-16 is
    seen at the first character), is reported as not decodable.
    """
    as_utf8 = body.cast("string")
    is_utf8 = charset.isin("utf-8", "utf8")
    known = F.lit(_known_charsets()).contains(F.concat(F.lit(" "), charset, F.lit(" ")))
    fits = _starts_wide(body) == charset.rlike(_UTF_16)
    # UTF-16 without a byte order mark is read in the order of its first character.
    little_endian = (charset == "utf-16") & (F.hex(F.substring(body, 1, 2)) == "3C00")
    name = F.when(little_endian, "utf-16le").otherwise(charset)
    decoded = F.when(known & fits, F.call_function("decode", body, name))
    ok = F.when(body.isNull() | (F.octet_length(body) == 0), F.lit(True)).when(is_utf8, F.is_valid_utf8(as_utf8) & fits).otherwise(
        F.coalesce(~decoded.contains("\ufffd"), F.lit(False))
    )
    text = F.when(ok & body.isNotNull(), F.when(is_utf8, as_utf8).otherwise(decoded))
    return text, ok


def with_text(responses: DataFrame) -> DataFrame:
    """Add charset, text and decoded_ok to rows holding a binary ``body``."""
    charset = declared_charset(F.col("body"))
    text, ok = decode_body(F.col("body"), F.col("charset"))
    return responses.withColumn("charset", charset).withColumn("decoded_ok", ok).withColumn("text", text)


# ---------------------------------------------------------------------------------------------
# Parsing and per-document inventory
# ---------------------------------------------------------------------------------------------

def parse(text: Column, row_names: Iterable[str] = ()) -> Column:
    return F.from_xml(text, envelope_schema(row_names), XML_OPTIONS)


def root_name(text: Column) -> Column:
    """The name of the root element; empty where its start tag also ends it, or is not found."""
    return F.regexp_extract(text, _ROOT_START, 1)


def is_one_element(text: Column, root: Column) -> Column:
    """Whether a text that the XML reader accepts holds nothing beside its root element, named ``root``.

    The reader stops at the end of the root element and accepts whatever follows. Where the root's end
    tag occurs once, at the very end, nothing can follow. Other texts are read again inside an outer
    element, which shows every element and text at their top level.
    """
    end = F.concat(F.lit("</"), root, F.lit(">"))
    spaced = [text.contains(F.concat(F.lit("</"), root, F.lit(blank))) for blank in " \t\r\n"]
    rest = F.rtrim(F.substr(text, F.instr(text, end)), F.lit(" \t\r\n"))
    plain = (root != "") & (rest == end) & ~reduce(or_, spaced)
    outer = F.concat(F.lit("<_>"), F.regexp_replace(text, _DECLARATIONS, ""), F.lit("</_>"))
    top = F.from_xml(outer, F.lit(_TOP_LEVEL), XML_OPTIONS | {"wildcardColName": "*"})
    alone = top[CORRUPT].isNull() & (F.size(top["*"]) == 1) & (F.trim(F.coalesce(top["#text"], F.lit(""))) == "")
    return F.when(plain, F.lit(True)).otherwise(F.coalesce(alone, F.lit(False)))


def block_names(block: Column) -> Column:
    """Declared column names of a block over all metadata/columns wrappers; null when none."""
    columns = F.flatten(F.array_compact(block["metadata"]["columns"]))
    return F.flatten(F.array_compact(columns["column"]))[ATTRIBUTE + "name"]


def block_rows(block: Column) -> Column:
    """Row elements of a block over all rows wrappers, in document order; null when none."""
    return F.flatten(F.array_compact(block["rows"]["row"]))


_BLOCK_TYPE = T.StructType([
    T.StructField("block_idx", T.IntegerType()),
    T.StructField("dataset_id", T.StringType()),
    T.StructField("names", T.ArrayType(T.StringType())),
    T.StructField("n_columns", T.IntegerType()),
    T.StructField("n_rows", T.IntegerType()),
])


def _block_summary(block: Column, idx: Column) -> Column:
    names = block_names(block)
    return F.struct(
        idx.cast("int").alias("block_idx"),
        block[ATTRIBUTE + "id"].alias("dataset_id"),
        F.coalesce(names, F.array().cast("array<string>")).alias("names"),
        F.coalesce(F.size(names), F.lit(0)).alias("n_columns"),
        F.coalesce(F.size(block_rows(block)), F.lit(0)).alias("n_rows"),
    )


def _reason(status: Column, body: Column, well_formed: Column, blocks: Column) -> Column:
    bad_id = F.exists(blocks, lambda b: b["dataset_id"].isNull() | ~b["dataset_id"].rlike(DATASET_ID))
    nameless = F.exists(blocks, lambda b: F.exists(b["names"], lambda n: n.isNull()))
    reserved = F.exists(
        blocks,
        lambda b: F.array_contains(b["names"], RESERVED_COLUMN)
        | (F.size(F.array_distinct(b["names"])) != F.size(F.array_distinct(F.transform(b["names"], F.lower)))),
    )
    headless = F.exists(blocks, lambda b: (b["n_rows"] > 0) & (b["n_columns"] == 0))
    return (
        F.when(~is_ok_status(status), "status")
        .when(body.isNull() | (F.octet_length(body) == 0), "empty")
        .when(~well_formed, "malformed")
        .when(bad_id, "dataset_id")
        .when(nameless, "column_name")
        .when(reserved, "reserved_column")
        .when(headless, "no_header")
    )


def parse_documents(responses: DataFrame, row_names: Sequence[str] = (), n_bytes: int = 0) -> DataFrame:
    """Decode and parse every response, keeping one row per input row. ``n_bytes`` is the size of all
    bodies, where it is known (see ``spread_documents``).

    Adds: charset, decoded_ok, well_formed, envelope (the parsed struct), blocks (one summary per
    direct ``data`` child: block_idx, dataset_id, names, n_columns, n_rows) and reason (the first
    lake-mode rule the document breaks, null when it can be ingested).
    """
    # The parse is the output of a generator (a one-element array, exploded), not a projected
    # column: the optimizer inlines projected columns into filters pushed below them, which
    # would parse every document once per reference to a rule that reads the envelope.
    docs = with_text(spread_documents(responses, n_bytes))
    # Starting the XML reader costs far more than an empty text is worth; most failed requests have one.
    has_text = F.length("text") > 0
    docs = docs.withColumn("_root", root_name(F.col("text")))
    docs = docs.withColumn("_alone", F.when(has_text, is_one_element(F.col("text"), F.col("_root"))))
    docs = docs.select("*", F.explode(F.array(F.when(has_text, parse(F.col("text"), row_names)))).alias("envelope"))
    well_formed = (
        F.col("decoded_ok") & F.col("text").isNotNull() & (F.length("text") > 0)
        & F.col("envelope").isNotNull() & F.col("envelope")[CORRUPT].isNull() & F.col("_alone")
    )
    blocks = F.when(
        well_formed,
        F.coalesce(
            F.transform(F.col("envelope")["data"], _block_summary),
            F.array().cast(T.ArrayType(_BLOCK_TYPE)),
        ),
    )
    return (
        docs.withColumn("well_formed", well_formed)
        .withColumn("blocks", blocks)
        .withColumn("reason", _reason(F.col("status"), F.col("body"), F.col("well_formed"), F.col("blocks")))
        .drop("text", "_root", "_alone")
    )


def lake_winners(blocks: Column) -> Column:
    """Lake mode: per dataset id the last block that has rows; blocks without rows are skipped."""
    return F.filter(
        blocks,
        lambda b: (b["n_rows"] > 0) & ~F.exists(
            blocks,
            lambda c: (c["dataset_id"] == b["dataset_id"]) & (c["block_idx"] > b["block_idx"]) & (c["n_rows"] > 0),
        ),
    )


def catalog_winners(blocks: Column) -> Column:
    """Catalog mode: per dataset id the last block, even an empty one."""
    return F.filter(
        blocks,
        lambda b: ~F.exists(
            blocks, lambda c: (c["dataset_id"] == b["dataset_id"]) & (c["block_idx"] > b["block_idx"])
        ),
    )


def last_block_with_id(blocks: Column, dataset_id: str, with_rows: bool) -> Column:
    """Summary of the last block with this id (optionally: having rows), null when none."""
    chosen = F.filter(
        blocks, lambda b: (b["dataset_id"] == dataset_id) & ((b["n_rows"] > 0) if with_rows else F.lit(True))
    )
    return F.try_element_at(chosen, F.lit(-1))


def rows_of_block(envelope: Column, block_idx: Column) -> Column:
    """Row structs of the block at a position of the envelope's data array (0-based)."""
    return block_rows(F.get(envelope["data"], block_idx))


def unique_header(names: Column) -> Column:
    """A header with repeated names kept at their first position only."""
    return F.array_distinct(names)
