"""Quality rules as a ledger: measure once, store failure bits, decide by policy later.

Each rule is evaluated once per document. The ledger keeps the measurements and one
bit per failed rule; a policy is a mask over those bits. Changing a policy, or asking
what one rule costs, reads the ledger and never the texts again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
DIGITS = "0123456789"
WINDOW = 5

# Rule name -> failure condition over the measurements. The position is the rule's bit:
# append new rules, never reorder them, so that stored ledgers keep their meaning.
RULES: dict[str, str] = {
    "few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "many_symbols": "10 * n_symbols > n_words",
    "word_length": "word_chars < 2 * n_words or word_chars > 20 * n_words",
    "many_digits": "2 * n_digits > word_chars",
}

BASE_RULES = ("few_words", "repeated_words")

# Policy version -> the rules it enforces.
POLICIES: dict[str, tuple[str, ...]] = {
    "length-and-repeats": BASE_RULES,
    "prose": tuple(RULES),
}
DEFAULT_POLICY = "prose"


def mask(rules: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    return sum(1 << list(RULES).index(rule) for rule in rules)


def _without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def _repeated_words(words: Column, hashes: Column) -> Column:
    """How many words lie in a window of WINDOW words found more than once in the text.

    Only texts with an equal pair of window hashes sort the windows with their positions.
    """
    ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def shared(windows: Column) -> Column:
        same = lambda w, i: F.coalesce(F.get(windows, i)["h"] == w["h"], F.lit(False))
        return F.filter(windows, lambda w, k: same(w, k - 1) | same(w, k + 1))

    # ``ordered`` is bound once as the element of a one-element array, not copied into the lambda.
    positions = F.sort_array(F.transform(F.flatten(F.transform(F.array(ordered), shared)), lambda w: w["i"]))
    start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n"))
    add = lambda s, p: F.struct(p.alias("last"), (s["n"] + F.least(F.lit(WINDOW), p - s["last"])).alias("n"))
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
        F.aggregate(positions, start, add, lambda s: s["n"])
    )


def quality_ledger(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Measurements and failure bits of every row of ``docs``.

    Words are runs of characters other than space and 0x09-0x0D. Returns ``key``, n_words,
    word_chars, n_symbols, n_digits, n_lines (lines with a word), n_dup_lines (those equal
    to an earlier one), n_repeat_words and failed_rules. A NULL or empty text has no words
    and measures 0 everywhere. Rows are independent: repeated rows and keys all stay, and
    other columns of ``docs`` are not carried, so their names cannot clash.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    split = docs.select(
        F.col(key),
        F.array_remove(F.split(body, "[\\x20\\x09-\\x0D]+"), "").alias("_words"),
        F.filter(F.split(body, "\n"), lambda line: F.translate(line, SPACES, "") != "").alias("_lines"),
        _without(body, SPACES).alias("word_chars"),
        (F.length(body) - _without(body, SYMBOLS)).alias("n_symbols"),
        (F.length(body) - _without(body, DIGITS)).alias("n_digits"),
    )
    last = F.size("_words") - WINDOW
    window = lambda i: F.xxhash64(*[F.get(F.col("_words"), i + k) for k in range(WINDOW)])
    hashed = split.withColumn("_hashes", F.when(last >= 0, F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), window)).otherwise(F.array().cast("array<bigint>")))
    measured = hashed.select(
        key,
        F.size("_words").cast("bigint").alias("n_words"),
        F.col("word_chars").cast("bigint"),
        F.col("n_symbols").cast("bigint"),
        F.col("n_digits").cast("bigint"),
        F.size("_lines").cast("bigint").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
        _repeated_words(F.col("_words"), F.col("_hashes")).cast("bigint").alias("n_repeat_words"),
    )
    bits = [F.when(F.expr(condition), F.lit(1 << i)).otherwise(F.lit(0)) for i, condition in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measured.withColumn("failed_rules", failed)


def passes(policy: str = DEFAULT_POLICY) -> Column:
    """Whether a ledger row passes every rule of ``policy``."""
    return F.col("failed_rules").bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def ablation(ledger: DataFrame, policy: str = DEFAULT_POLICY) -> DataFrame:
    """For each rule of ``policy``: documents failing it, and those that it alone rejects.

    Works on the counts of distinct bit patterns (at most 2 ** rules), not on documents.
    """
    patterns = ledger.groupBy(F.col("failed_rules").bitwiseAND(F.lit(mask(POLICIES[policy]))).alias("bits")).count()
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(mask((r,))).alias("bit")) for r in POLICIES[policy]]))
    tally = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))
    return (
        patterns.select("bits", "count", rules.alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            tally(F.col("bits").bitwiseAND(F.col("r.bit")) != 0).alias("n_failed"),
            tally(F.col("bits") == F.col("r.bit")).alias("n_failed_alone"),
        )
    )


def keep_good(docs: DataFrame, policy: str = DEFAULT_POLICY, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text passes ``policy``.

    The verdict is computed beside each row, so repeated or NULL keys need no join. Rejected
    rows go by exploding a NULL array: a filter would be pushed down, below the measurements,
    and repeat their work for every word.
    """
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"), F.col(text).alias("_text"))
    kept = F.explode(F.when(passes(policy), F.array(F.lit(True))))
    return quality_ledger(row, key="_row", text="_text").select("_row", kept).select("_row.*")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measurements and verdict of every document."""
    ledger = quality_ledger(spark.read.parquet(f"{source_dir}/documents.parquet"))
    base = F.col("failed_rules").bitwiseAND(F.lit(mask(BASE_RULES))) != 0
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", base.alias("base_failed"), passes().alias("kept"), "failed_rules")
