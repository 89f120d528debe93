"""Finds and removes personal data: e-mail and IP addresses, card and phone numbers, and the
words that give them away.

The addresses and numbers are the protected entities. A word that mostly occurs in documents
with one entity discloses it even where the entity itself is gone or was never named. How much it discloses is their
pointwise mutual information over the corpus, relative to the information of the entity:
1 when the word occurs nowhere else. Words above a threshold are treated like the entity.

Everything runs as column expressions. Patterns are written so that a search takes time in
proportion to the text: runs are matched whole and only from their start.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import matching, stored

_MAILBOX = "A-Za-z0-9._%+-"
PATTERNS = {
    "email": rf"(?:\G|(?<![{_MAILBOX}]))[{_MAILBOX}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_SPAN = "array<struct<start:int,rank:int,end:int,kind:string,value:string>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether a card number's check digit is right."""
    backwards = F.reverse(digits)

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(backwards, i, F.lit(1)).cast("int")
        twice = F.when(i % 2 == 0, digit * 2).otherwise(digit)
        return total + F.when(twice > 9, twice - 9).otherwise(twice)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    size = F.length(_digits(value))
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.coalesce(part.try_cast("long"), F.lit(256)) <= 255)
    if kind == "card":
        return F.when(size.between(14, 19), _luhn(_digits(value))).otherwise(False)
    return size.between(10, 15) if kind == "phone" else F.lit(True)


def _valid_spans(kind: str, spans: Column) -> Column:
    return F.filter(spans, lambda s: _valid(kind, s["value"]))


def find_spans(text: Column, pattern: Column, kind: str, rank: int) -> Column:
    """Every match of a pattern with its place in code points. The places are the running sum
    of the lengths of the matches and of the text between them."""
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    between = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("spans"))

    def add(so_far: Column, part: Column) -> Column:
        begin = so_far["at"] + F.length(part["gap"])
        end = begin + F.length(part["value"])
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"), part["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(so_far["spans"], F.array(span)).alias("spans"))

    parts = F.arrays_zip(between.alias("gap"), found.alias("value"))
    return F.when(F.size(found) > 0, F.aggregate(parts, start, add, lambda x: x["spans"])).otherwise(F.array().cast(_SPAN))


def _words(text: Column) -> Column:
    """The distinct words of four letters or more outside e-mail addresses, in lower case."""
    address = rf"(?<![{_MAILBOX}])[{_MAILBOX}]++@[A-Za-z0-9.-]++"
    found = F.regexp_extract_all(F.lower(text), F.lit(rf"{address}|\p{{L}}{{4,}}"), F.lit(0))
    return F.filter(F.array_distinct(found), lambda word: ~word.contains("@"))


def disclosing_terms(entities: DataFrame, texts: DataFrame, disclosure: float, support: int) -> DataFrame:
    """Words that disclose an entity (`term`), from the entities `(key, value)` of each row and
    the rows `(key, text)` of the corpus; `key` is the same for equal texts.

    Copies of one text are one piece of evidence for `support`."""
    held = stored(entities.groupBy("key", "value").agg(F.count("*").alias("copies")), "entities-of-texts")
    known = held.groupBy("value").agg(F.sum("copies").alias("holders"), F.count("*").alias("texts")).where(F.col("texts") >= support)
    held = stored(held.join(known.drop("texts"), "value"), "repeated-entities")
    if held.isEmpty():
        return held.select(F.col("value").alias("term"))
    near = stored(matching(texts, held.select("key"), "key").select("key", F.explode(_words(F.col("text"))).alias("term")).distinct(), "words-with-entities")
    candidates = stored(near.groupBy("term").count().where(F.col("count") >= support).select("term"), "candidate-terms")
    words = texts.select(F.explode(_words(F.col("text"))).alias("term"))
    spread = stored(matching(words, candidates, "term").groupBy("term").agg(F.count("*").alias("documents")), "spread-of-terms")
    total = F.lit(float(max(2, texts.count())))
    information = F.log(total / F.least(F.col("holders"), total - 1))
    mutual = lambda together: F.log(together * total / (F.col("holders") * F.col("documents")))
    # a word in too many documents can't pass, even if all documents with the entity hold it
    pairs = held.join(near.join(spread, "term"), "key").where(mutual(F.col("holders")) >= disclosure * information)
    pairs = pairs.groupBy("value", "term", "holders", "documents").agg(F.sum("copies").alias("together"), F.count("*").alias("texts"))
    return pairs.where((F.col("texts") >= support) & (mutual(F.col("together")) >= disclosure * information)).select("term").distinct()


def personal_data(docs: DataFrame, disclosure: float = 0.8, support: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: its id and `spans`, an array of (start, rank, end, kind,
    value) by start and then kind. Places count code points, the end is exclusive.

    Kinds are email, ip, card and phone, and `term` for disclosing words: words of four letters
    or more that stand in at least `support` different texts with one entity, and hardly
    elsewhere. They are marked in every document. NULL and empty texts have no spans.
    Repeated rows give repeated results; other columns are ignored."""
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    # equal texts have equal keys; the salt deals out their rows in joins
    texts = texts.select("id", "text", F.unhex(F.md5("text")).alias("key"), F.xxhash64("id").alias("salt"))
    kinds = [_valid_spans(kind, find_spans(F.col("text"), F.lit(pattern), kind, i)) for i, (kind, pattern) in enumerate(PATTERNS.items())]
    base = stored(texts.select("id", "key", "salt", F.concat(*kinds).alias("spans")), "personal-data")

    entities = base.select("key", F.explode(F.array_distinct(F.transform("spans", lambda s: F.lower(s["value"])))).alias("value"))
    terms = stored(disclosing_terms(entities, texts.select("key", "text"), disclosure, support), "disclosing-terms")
    words = texts.select("key", "salt", F.explode(_words(F.col("text"))).alias("term"))
    told = stored(matching(words, terms, "term").groupBy("key", "salt").agg(F.array_sort(F.collect_set("term")).alias("terms")), "documents-with-terms")
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.concat_ws("|", "terms"), F.lit(r")(?!\p{L})"))
    marked = texts.join(told, ["key", "salt"]).groupBy("key", "salt").agg(
        F.first(find_spans(F.col("text"), pattern, "term", len(PATTERNS))).alias("more"))
    none = F.array().cast(_SPAN)
    return base.join(marked, ["key", "salt"], "left").select(
        F.col("id").alias(id_col), F.array_sort(F.concat("spans", F.coalesce("more", none))).alias("spans"))


def remove_spans(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets, and disclosing words by
    [term]. Of overlapping spans the first one counts."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def cut(so_far: Column, s: Column) -> Column:
        kept = F.substring(text, so_far["at"] + 1, s["start"] - so_far["at"])
        replaced = F.concat(so_far["out"], kept, F.lit("["), s["kind"], F.lit("]"))
        return F.when(s["start"] >= so_far["at"], F.struct(s["end"].alias("at"), replaced.alias("out"))).otherwise(so_far)

    return F.aggregate(spans, start, cut, lambda x: F.concat(x["out"], F.substring(text, x["at"] + 1, F.length(text))))


def span_text(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
