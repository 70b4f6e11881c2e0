"""Credentials in texts: plain finds, and weaker ones that only count together.

Three kinds of span are reported wherever they occur: assignments to names such as
``password``, access identifiers, and long hexadecimal strings. Other parts of a credential
are too common to report alone: a bare key of 40 characters, an account name, the address of
a service. These are matched as weak candidates, and an interval join over the spans of a
document reports them only if their counterpart lies within the same scope, ``SCOPE``
characters to either side: a bare key needs an identifier or an account, an account or an
address needs a secret.

All of it is built-in DataFrame functions. Positions are code points, ends exclusive. A null
text is an empty one. Documents are told apart by id and text, so repeated rows get the same
result, each in its own row.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchcast.llm.tables import DOCUMENTS, read_table, texts

SCOPE = 300
REDACTED = "[secret]"

_SECRET, _IDENTIFIER, _ADDRESS = "secret", "identifier", "address"


class Kind(NamedTuple):
    """A pattern for one kind of span, the part it plays, and what a weak one needs nearby."""

    name: str
    pattern: str
    part: str
    needs: str | None = None
    value_group: int = 0
    least_value: int = 0
    most_value: int | None = None


KINDS = [
    Kind("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                   r"""([A-Za-z0-9+/_.=-]+)""", _SECRET, value_group=2, least_value=6),
    Kind("access", "AKIA[A-Z0-9]{16,}", _IDENTIFIER),
    Kind("hex", "[0-9a-f]{24,}", _SECRET),
    Kind("key", "[A-Za-z0-9+/]{40,}", _SECRET, needs=_IDENTIFIER, most_value=40),
    Kind("account", r"""(?i)(user(?:name)?|login|client_?id)["']?\x20*[:=]\x20*["']?"""
                    r"""([A-Za-z0-9_.@-]+)""", _IDENTIFIER, needs=_SECRET),
    Kind("address", r"(?:https?|postgresql|mysql|mongodb|redis|amqp|ftp)://[A-Za-z0-9._~:@/-]+",
         _ADDRESS, needs=_SECRET),
]
BASE_KINDS = [k.name for k in KINDS if not k.needs]


def _matches(text: Column, number: int, kind: Kind) -> Column:
    """Per match of the pattern: the characters since the previous match, and its own."""
    pattern = F.lit(kind.pattern)

    def value(match: Column) -> Column:
        return F.length(F.regexp_extract(match, kind.pattern, kind.value_group))

    found = F.arrays_zip(
        F.transform(F.split(text, kind.pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), lambda m: F.struct(
            F.length(m).alias("size"),
            ((value(m) >= kind.least_value) & (value(m) <= (kind.most_value or 1 << 30)))
            .alias("valid"))).alias("match"))
    rows = F.transform(found, lambda m, i: F.struct(
        F.lit(number).alias("kind"), i.alias("at"), m["gap"].alias("gap"),
        m["match"]["size"].alias("size"), m["match"]["valid"].alias("valid")))
    return F.when(text.rlike(kind.pattern), F.filter(rows, lambda r: r["size"].isNotNull()))


def _candidates(docs: DataFrame) -> DataFrame:
    """All spans, weak ones included, and one row of no kind per document with its copies."""
    document = F.array(F.struct(F.lit(-1).alias("kind"), F.lit(0).alias("at"),
                                F.lit(0).alias("gap"), F.lit(0).alias("size"),
                                F.lit(True).alias("valid")))
    found = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.explode(F.concat(
        document, *(F.coalesce(_matches(F.col("text"), i, k), F.slice(document, 1, 0))
                    for i, k in enumerate(KINDS)))).alias("m"))
    each = (found.select("doc_id", "text_hash", "m.*").repartition("doc_id", "text_hash")
            .groupBy("doc_id", "text_hash", "kind", "at", "gap", "size", "valid")
            .agg(F.count("*").alias("copies")))
    so_far = Window.partitionBy("doc_id", "text_hash", "kind").orderBy("at")
    end = F.sum(F.col("gap") + F.col("size")).over(so_far)
    return each.withColumn("end", end).where("valid").select(
        "doc_id", "text_hash", "kind", "copies", (F.col("end") - F.col("size")).alias("start"), "end")


def _by_kind(values: list) -> Column:
    return F.element_at(F.array(*map(F.lit, values)), F.col("kind") + 1)


def _linked(spans: DataFrame) -> DataFrame:
    """The weak spans that have their counterpart in scope: a semi-join on document and
    stretch of text, with the distance as its condition."""
    weak = spans.where(F.col("kind") >= len(BASE_KINDS)).withColumn(
        "needs", _by_kind([k.needs for k in KINDS]))
    stretch = F.floor(F.col("start") / SCOPE)
    weak = weak.withColumn("stretch", F.explode(F.array(stretch - 1, stretch, stretch + 1)))
    parts = spans.where("kind >= 0").select(
        F.col("doc_id").alias("p_doc"), F.col("text_hash").alias("p_hash"),
        _by_kind([k.part for k in KINDS]).alias("part"), stretch.alias("p_stretch"),
        F.col("start").alias("p_start"), F.col("end").alias("p_end"))
    near = weak.join(parts, F.col("doc_id").eqNullSafe(F.col("p_doc"))
                     & (F.col("text_hash") == F.col("p_hash"))
                     & (F.col("stretch") == F.col("p_stretch")) & (F.col("needs") == F.col("part"))
                     & (F.abs(F.col("start") - F.col("p_start")) <= SCOPE)
                     & ((F.col("end") <= F.col("p_start")) | (F.col("start") >= F.col("p_end"))),
                     "left_semi")
    return near.select(spans.columns).distinct()


def find_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document row: ``spans``, an array of start, kind number and end, in that order.

    ``text_hash`` is the ``xxhash64`` of the text, to join the spans back to it.
    """
    known = texts(docs, id_col, text_col).toDF("doc_id", "text")
    spans = _candidates(known)
    kept = spans.where(F.col("kind") < len(BASE_KINDS)).unionByName(_linked(spans))
    per_document = kept.groupBy("doc_id", "text_hash").agg(
        F.max(F.when(F.col("kind") < 0, F.col("copies"))).alias("copies"),
        F.array_sort(F.collect_list(F.when(F.col("kind") >= 0, F.struct("start", "kind", "end"))))
        .alias("spans"))
    return per_document.withColumn(
        "_copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).drop("_copy", "copies")


def _written(spans: Column) -> Column:
    names = F.array(*(F.lit(k.name) for k in KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every reported span in ``text`` replaced by a mark; other texts, nulls
    included, stay as they are. ``n_chars`` follows the new text."""
    found = find_spans(docs).where(F.size("spans") > 0).dropDuplicates(["doc_id", "text_hash"])
    found = found.toDF("_doc", "_hash", "_spans")
    joined = docs.join(found, docs["doc_id"].eqNullSafe(F.col("_doc"))
                       & (F.xxhash64(docs["text"]) == F.col("_hash")), "left")
    # The text between the spans: from the furthest end so far to the next start.
    ends = F.transform("_spans", lambda s: s["end"])

    def edge(i: Column) -> Column:
        return F.when(i == 0, F.lit(0)).otherwise(
            F.array_max(F.slice(ends, F.lit(1), F.greatest(i, F.lit(1)))))

    kept = F.transform(F.concat("_spans", F.array(F.struct(
        F.length(docs["text"]).cast("long").alias("start"), F.lit(-1).alias("kind"),
        F.lit(0).cast("long").alias("end")))), lambda s, i: F.when(
            s["start"] >= edge(i), F.substring(docs["text"], (edge(i) + 1).cast("int"),
                                               (s["start"] - edge(i)).cast("int"))))
    text = F.when(F.col("_spans").isNull(), docs["text"]).otherwise(
        F.array_join(F.array_compact(kept), REDACTED))
    cleaned = joined.withColumn("_text", text)
    changed = F.col("_spans").isNotNull()
    return cleaned.select(*(
        F.col("_text").alias(c) if c == "text"
        else F.when(changed, F.length("_text")).otherwise(docs[c]).cast(docs.schema[c].dataType)
        .alias(c) if c == "n_chars" else docs[c] for c in docs.columns))


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's credential spans, with counts and a digest of the plain finds."""
    found = find_spans(read_table(spark, folder, DOCUMENTS))

    def of_kind(i: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == i)).cast("long")

    base = F.filter("spans", lambda s: s["kind"] < len(BASE_KINDS))
    return found.select(
        "doc_id", *(of_kind(i).alias(f"n_{name}") for i, name in enumerate(BASE_KINDS)),
        F.sha2(_written(base), 256).alias("base_sha256"), _written(F.col("spans")).alias("spans"))
