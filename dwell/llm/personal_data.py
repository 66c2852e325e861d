r"""Find personal data, and the terms that would still give it away once it is removed.

Emails, IP addresses, payment cards and phone numbers are found by pattern.  Then the corpus tells
how much each word discloses, by pointwise mutual information: a name that mostly stands with one
person's email carries most of the information in that email, and a word that stands mostly in
documents with personal data carries most of the information that such data is there.  Words above
the threshold are generalised in all documents, also where the data itself is not given.

All steps are built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwell.llm.common import replace_spans, stage

KINDS = ("email", "ip", "card", "phone")
TERM = "term"

# In each pattern, runs are taken whole (possessively) and only tried from their start or from the end
# of the last match.  This finds the same matches as plain repetition, in linear time.
_EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}"
_CARD = r"[0-9](?:[\x20-]?[0-9])++"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_BYTE = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})"
_SPANS = "array<struct<start:int,kind:int,end:int>>"
_WORD = r"\p{L}{3,}"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit is right: every second digit from the right counts twice."""
    backwards = F.reverse(digits)

    def worth(i: Column) -> Column:
        digit = F.substring(backwards, i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, digit).when(digit > 4, digit * 2 - 9).otherwise(digit * 2)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, i: total + worth(i)) % 10 == 0


def _matches(text: Column, pattern: str | Column, kind: int, valid) -> Column:
    """Spans of the leftmost, non-overlapping matches that are ``valid``, in code points.

    The text between matches gives their places.
    """
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("match"))
    empty = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.array(F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end")))
        keep = F.coalesce(valid(part["match"]), F.lit(False))
        return F.struct(end.alias("at"), F.when(keep, F.concat(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    return F.aggregate(parts, empty, add)["spans"]


def pattern_spans(text: Column) -> Column:
    """All spans found by pattern: ``start``, ``kind`` (place in ``KINDS``) and ``end``, in order."""
    none = F.array().cast(_SPANS)
    email = F.when(text.contains("@"), _matches(text, _EMAIL, 0, lambda m: m.isNotNull()))
    ip = F.when(text.rlike(r"[0-9]\.[0-9]"), _matches(
        text, _IP, 1, lambda m: m.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")))
    card = F.when(text.rlike(r"[0-9](?:[\x20-]?[0-9]){13}"), _matches(
        text, _CARD, 2, lambda m: F.length(_digits(m)).between(14, 19) & _luhn(_digits(m))))
    phone = F.when(text.contains("+"), _matches(
        text, _PHONE, 3, lambda m: F.length(_digits(m)).between(10, 15)))
    return F.array_sort(F.concat(*[F.coalesce(spans, none) for spans in (email, ip, card, phone)]))


def _words(text: Column) -> Column:
    """The distinct lower-case words of a text; those inside emails belong to the email."""
    plain = F.when(text.contains("@"), F.regexp_replace(text, _EMAIL, " ")).otherwise(text)
    return F.array_distinct(F.regexp_extract_all(F.lower(plain), F.lit(_WORD), F.lit(0)))


def _values(text: Column, spans: Column) -> Column:
    """Hashes of the distinct values in a text; case and the way numbers are grouped don't count."""
    def value(span: Column) -> Column:
        found = F.substring(text, span["start"] + 1, span["end"] - span["start"])
        return F.xxhash64(span["kind"], F.when(span["kind"] >= 2, _digits(found)).otherwise(F.lower(found)))

    return F.array_distinct(F.transform(spans, value))


def _distinct_texts(searched: DataFrame) -> DataFrame:
    """One row of each text (``row``, ``text``)."""
    repeated = (searched.groupBy(F.xxhash64("text").alias("_text")).agg(F.min("row").alias("_first"), F.count(F.lit(1)).alias("_n"))
                .where("_n > 1").drop("_n"))
    return (searched.join(stage(repeated, "repeated-texts"), F.xxhash64("text") == F.col("_text"), "left")
            .where(F.col("_first").isNull() | (F.col("row") == F.col("_first"))).drop("_text", "_first"))


def _pointing_terms(holders: DataFrame, counts: DataFrame, total: int, threshold: float, least_together: int) -> DataFrame:
    """``term, disclosure`` of the words that point to one value (see ``disclosing_terms``)."""
    values = holders.select("row", F.explode("values").alias("value"))
    known = (values.groupBy(F.col("value").alias("_value")).agg(F.count(F.lit(1)).alias("n_value"))
             .where((F.col("n_value") >= least_together) & (F.col("n_value") < total)))
    shared = (values.join(stage(known, "shared-values"), F.col("value") == F.col("_value"))
              .groupBy(F.col("row").alias("_row")).agg(F.collect_list(F.struct("value", "n_value")).alias("shared")))
    pairs = (holders.join(stage(shared, "value-places"), F.col("row") == F.col("_row"))
             .select(F.explode(_words(F.col("text"))).alias("term"), "shared")
             .select("term", F.explode("shared").alias("of"))
             .groupBy("term", "of").agg(F.count(F.lit(1)).alias("together")).where(F.col("together") >= least_together))
    p, q = F.col("of.n_value") / total, F.col("together") / F.col("n")
    rest = F.when(q < 1, (1 - q) * F.log((1 - q) / (1 - p))).otherwise(0.0)
    return (pairs.join(counts, F.xxhash64("term") == F.col("_hash"))
            # Chernoff's bound: so many meetings by chance are expected less than once in total**2 pairs.
            .where((q > p) & (F.col("n") * (q * F.log(q / p) + rest) >= 2 * F.log(F.lit(total))))
            .groupBy("term").agg(F.max(F.log(q / p) / -F.log(p)).alias("disclosure")).where(F.col("disclosure") >= threshold))


def disclosing_terms(texts: DataFrame, *, threshold: float, least_documents: int, least_values: int,
                     least_together: int) -> DataFrame:
    """``term, disclosure`` of the words that reveal personal data.

    ``texts`` has the distinct texts of the corpus with their ``row`` and ``spans``, so copies of a
    document count once.  With p the share of texts that hold some value and q their share among texts
    with the word, the word discloses ``log(q / p) / -log(p)`` of the information in the value: 0 if it
    is independent, 1 if it never occurs without.  Word and value must meet in at least
    ``least_together`` texts and more often than by chance.

    The same is asked of "there is personal data", with p the share of all texts with ``spans``.  Such a
    word must meet at least ``least_documents`` of them and about ``least_values`` different values.
    """
    holders = texts.where(F.size("spans") > 0).withColumn("values", _values(F.col("text"), F.col("spans")))
    # Words are counted by hash: partial sums per task are all that moves.
    counts = stage(texts.select(F.explode(_words(F.col("text"))).alias("word"))
                   .groupBy(F.xxhash64("word").alias("_hash")).agg(F.count(F.lit(1)).alias("n")), "word-counts")
    total = texts.count()
    pointing = _pointing_terms(holders, counts, max(1, total), threshold, least_together)
    share = holders.count() / max(1, total)
    if not 0 < share < 1:
        return pointing
    # One of 64 bits stands for each value.
    slots = F.aggregate("values", F.lit(0).cast("long"), lambda bits, v: bits.bitwiseOR(
        F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(v, F.lit(64)).cast("int"))))
    near = (holders.select(slots.alias("slots"), F.explode(_words(F.col("text"))).alias("term"))
            .groupBy("term").agg(F.count(F.lit(1)).alias("n_near"), F.bit_count(F.bit_or("slots")).alias("values"))
            .where((F.col("n_near") >= least_documents) & (F.col("values") >= least_values)))
    told = F.log(F.col("n_near") / F.col("n") / share) / -F.log(F.lit(share))
    general = (near.join(counts, F.xxhash64("term") == F.col("_hash"))
               .select("term", told.alias("disclosure")).where(F.col("disclosure") >= threshold))
    return pointing.unionByName(general).groupBy("term").agg(F.max("disclosure").alias("disclosure"))


def find_personal_data(docs: DataFrame, *, threshold: float = 0.8, least_documents: int = 20,
                       least_values: int = 10, least_together: int = 3) -> DataFrame:
    """``doc_id, spans, sanitised`` for every row of ``docs`` (``doc_id``, ``text``).

    ``spans`` is ordered by start, then by kind: ``KINDS`` found by pattern, then ``term`` for words that
    disclose personal data, in whatever document they stand.  ``sanitised`` is the text with all of them
    replaced, or null where the text has none and stands as it is.  A null text counts as empty.

    Edited copies of a document are different texts, and rare words that they share with a value point
    to it; remove near copies first if that is not wanted.
    """
    text = F.coalesce("text", F.lit(""))
    searched = stage(docs.select("doc_id", text.alias("text")).withColumn("spans", pattern_spans(F.col("text")))
                     .withColumn("row", F.monotonically_increasing_id()), "personal-data")
    terms = stage(disclosing_terms(_distinct_texts(searched), threshold=threshold, least_documents=least_documents,
                                   least_values=least_values, least_together=least_together), "disclosing-terms")
    told = stage(searched.select("row", F.explode(_words(F.col("text"))).alias("term")).join(terms, "term")
                 .groupBy(F.col("row").alias("_row")).agg(F.array_join(F.array_sort(F.collect_set("term")), "|").alias("words")),
                 "told-documents")
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.col("words"), F.lit(r")(?!\p{L})"))
    outside = F.filter(_matches(F.col("text"), pattern, len(KINDS), lambda m: m.isNotNull()),
                       lambda t: ~F.exists("spans", lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])))
    everything = F.when(F.col("words").isNull(), F.col("spans")).otherwise(
        F.array_sort(F.concat("spans", F.coalesce(outside, F.array().cast(_SPANS)))))
    named = F.transform("spans", lambda s: F.struct(
        F.element_at(F.array(*map(F.lit, (*KINDS, TERM))), s["kind"] + 1).alias("kind"),
        s["start"].alias("start"), s["end"].alias("end")))
    return (searched.join(told, F.col("row") == F.col("_row"), "left").withColumn("spans", everything)
            .select("doc_id", named.alias("spans"),
                    F.when(F.size("spans") > 0, replace_spans(F.col("text"), named, lambda s: s["kind"])).alias("sanitised")))
