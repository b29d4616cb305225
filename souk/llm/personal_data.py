"""Find personal data in texts, and the words that give it away, and blank both out.

E-mail addresses, IP addresses, card and phone numbers are found by pattern. A word near
such an entity reveals it when the corpus hardly uses the word elsewhere: whoever reads the
word can then tell the entity. How much a word discloses is the share of the different texts
with the word in which it stands near the entity, so neither copies nor the size of the corpus
count. A word that reveals an entity is blanked out wherever it stands.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm.components import stored

# Possessive quantifiers and the look-behind only avoid trying the same run of characters again
# from every place in it; \G lets a match begin where the one before it ended.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TERM = "term"
SPACES = r"[\x20\x09-\x0D]+"
BESIDE = 200  # characters on either side of an entity whose words may reveal it
MIN_TOGETHER = 3
MIN_SHARE = 0.5  # of the texts with the word that have it near the entity

_SPAN = "array<struct<start:int,end:int,value:string>>"


def find_spans(text: Column, pattern: str | Column) -> Column:
    """Start, end (in characters) and value of each leftmost, non-overlapping match.

    The texts between matches and the matches themselves alternate, so their lengths add up
    to the places.
    """
    pattern = F.lit(pattern)
    matches, between = F.regexp_extract_all(text, pattern, F.lit(0)), F.split(text, pattern, -1)
    parts = F.arrays_zip(matches.alias("value"), F.slice(between, F.lit(1), F.size(matches)).alias("gap"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("spans"))

    def add(state: Column, part: Column) -> Column:
        begin = state["at"] + F.length(part["gap"])
        end = begin + F.length(part["value"])
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(F.struct(begin.alias("start"), end.alias("end"), part["value"].alias("value")))).alias("spans"))

    found = F.aggregate(parts, start, add, lambda s: s["spans"])
    return F.when(F.regexp_like(text, pattern), found).otherwise(F.array().cast(_SPAN))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    """Every second digit from the right counts double, less 9 if over 9; tens must result."""
    backwards = F.reverse(_digits(value))

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(backwards, place + 1, F.lit(1)).cast("int") * (1 + place % 2)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(0), F.length(backwards) - 1), F.lit(0), add) % 10 == 0


CHECKS = {
    "email": lambda value: F.lit(True),
    "ip": lambda value: F.regexp_like(value, F.lit(r"^0*+(?:[0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\.0*+(?:[0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])){3}$")),
    "card": lambda value: F.when(F.length(_digits(value)).between(13, 19), _passes_luhn(value)).otherwise(False),
    "phone": lambda value: F.length(_digits(value)).between(9, 15),
}


def _checked(kind: str) -> Column:
    return F.filter(kind, lambda span: CHECKS[kind](span["value"]))


def _places(kind: str) -> Column:
    """kind:start:end of each span."""
    return F.transform(kind, lambda s: F.concat_ws(":", F.lit(kind), s["start"].cast("string"), s["end"].cast("string")))


def _marked(kind: str) -> Column:
    return F.transform(kind, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(kind).alias("kind")))


def _words(text: Column) -> Column:
    """The different words of a text, as they stand."""
    return F.array_distinct(F.filter(F.split(text, SPACES), lambda w: w != ""))


def _term(word: Column) -> Column:
    return F.xxhash64(F.lower(word))


def _any_of(words: Column) -> Column:
    """A pattern for whole words, each taken literally."""
    literal = F.transform(words, lambda w: F.concat(F.lit(r"\Q"), F.replace(w, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E")))
    return F.concat(F.lit(r"(?<![^\x20\x09-\x0D])(?:"), F.array_join(literal, "|"), F.lit(r")(?![^\x20\x09-\x0D])"))


def _context(text: Column, span: Column) -> Column:
    """The whole words around a span. Words that touch it are part of it."""
    low = F.greatest(span["start"] - BESIDE, F.lit(0))
    before, after = F.substring(text, low + 1, span["start"] - low), F.substring(text, span["end"] + 1, F.lit(BESIDE))
    opens, closes = F.when(low == 0, " ").otherwise(""), F.when(span["end"] + BESIDE >= F.length(text), " ").otherwise("")
    cut = lambda part: F.regexp_replace(part, r"^[^\x20\x09-\x0D]+|[^\x20\x09-\x0D]+$", "")
    return F.concat(cut(F.concat(opens, before)), F.lit(" "), cut(F.concat(after, closes)))


def _telling_terms(rows: DataFrame, base: DataFrame) -> DataFrame:
    """Terms that reveal an entity, counted over different texts."""
    near = base.where(F.size("beside") > 0).select("print", "beside").dropDuplicates(["print"]).select("print", F.explode("beside").alias("b"))
    words = near.select("print", "b.entity", F.explode(_words(F.col("b.context"))).alias("w")).select("print", "entity", _term(F.col("w")).alias("term"))
    by_text = words.groupBy("entity", "term", "print").agg(F.count("*").alias("n"))
    together = by_text.groupBy("entity", "term").agg(F.sum("n").alias("n"), F.count("*").alias("together")).where(F.col("n") >= MIN_TOGETHER)
    most = stored(together.groupBy("term").agg(F.max("together").alias("together")), "terms")

    copies = stored(base.groupBy("print").agg(F.count("*").alias("copies")).where("copies > 1"), "copies")
    weighed = rows.join(copies, "print", "left").select((1 / F.coalesce("copies", F.lit(1))).alias("weight"), F.explode(_words(F.col("text"))).alias("w"))
    texts = weighed.select("weight", _term(F.col("w")).alias("term")).join(most, "term").groupBy("term", "together").agg(F.round(F.sum("weight")).alias("texts"))
    return stored(texts.where(F.col("together") >= MIN_SHARE * F.col("texts")).select("term"), "telling")


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, print (a hash of the text) and one array of spans for each kind of personal data,
    and for the words that reveal it (kind ``term``).

    Matches that fail their kind's check are dropped. NULL and empty texts have no spans.
    Repeated rows and keys keep their own rows; other columns are not carried.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(key).alias("key"), body.alias("text"), F.xxhash64(body).alias("print"))
    matched = rows.select("key", "print", "text", *[find_spans(F.col("text"), p).alias(k) for k, p in PATTERNS.items()])
    checked = matched.select("key", "print", "text", *[_checked(k).alias(k) for k in PATTERNS])
    every = F.concat(*PATTERNS)
    beside = F.transform(every, lambda s: F.struct(
        s["value"].alias("entity"),
        _context(F.col("text"), s).alias("context"),
    ))
    base = stored(checked.select("key", "print", *PATTERNS, beside.alias("beside")), "personal-data")

    held = rows.select("key", "print", F.explode(_words(F.col("text"))).alias("w")).withColumn("term", _term(F.col("w")))
    telling = held.join(_telling_terms(rows, base), "term").groupBy("key", "print").agg(F.collect_set("w").alias("words"))
    same = F.col("key").eqNullSafe(F.col("_key")) & (F.col("print") == F.col("_print"))
    renamed = {"key": "_key", "print": "_print"}
    marked = rows.join(stored(telling.withColumnsRenamed(renamed), "held"), same).select("key", "print", find_spans(F.col("text"), _any_of(F.col("words"))).alias(TERM))
    found = base.join(marked.dropDuplicates(["key", "print"]).withColumnsRenamed(renamed), same, "left").withColumn("known", F.concat(*PATTERNS))
    apart = F.filter(TERM, lambda t: ~F.exists("known", lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])))
    return found.select(F.col("key").alias(key), "print", *PATTERNS, F.coalesce(apart, F.array().cast(_SPAN)).alias(TERM))


def blank_out(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs``, all columns and rows, each span of personal data replaced by its kind: <email>."""
    kinds = [*PATTERNS, TERM]
    found = find_personal_data(docs, key, text).where(F.size(F.concat(*kinds)) > 0).dropDuplicates([key, "print"])
    marked = F.concat(*map(_marked, kinds))
    spans = found.select(F.col(key).alias("_key"), F.col("print").alias("_print"), F.array_sort(marked).alias("_spans"))
    body = F.col(f"d.{text}")

    def replace(state: Column, span: Column) -> Column:
        kept = F.substring(body, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        done = F.struct(span["end"].alias("at"), F.concat(state["text"], kept, F.lit("<"), span["kind"], F.lit(">")).alias("text"))
        return F.when(span["end"] <= state["at"], state).otherwise(done)  # within the span before it

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    blanked = F.aggregate("_spans", start, replace, lambda s: F.concat(s["text"], F.substring(body, s["at"] + 1, F.length(body))))
    same = F.col(f"d.{key}").eqNullSafe(F.col("_key")) & (F.xxhash64(F.coalesce(body, F.lit(""))) == F.col("_print"))
    new = F.when(F.col("_spans").isNull(), body).otherwise(blanked).alias(text)
    return docs.alias("d").join(spans, same, "left").select(*[new if c == text else F.col(f"d.`{c}`") for c in docs.columns])


def document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(spark.read.parquet(f"{source_dir}/documents.parquet"))
    places = lambda kinds: F.array_join(F.concat(*map(_places, kinds)), ",")
    return found.select(
        "doc_id",
        *[F.size(k).cast("bigint").alias(f"n_{k}") for k in PATTERNS],
        F.sha2(places(PATTERNS).cast("binary"), 256).alias("base_sha256"),
        places([*PATTERNS, TERM]).alias("spans"),
    )
