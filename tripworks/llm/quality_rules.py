"""Rule-based text quality as a short-circuit cascade of SQL expressions.

A text is dropped by the first rule that rejects it, and later rules aren't
evaluated.  The order of the rules is measured: each runs on a sample of the texts,
and those that reject most texts per second come first.  The order changes the cost
and the reported rule, never which texts are kept.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, functions as F

from tripworks.session import checkpoint_root

_SPACES = " \t\n\x0b\x0c\r"
#: Rules by name: SQL conditions over the text under which it's rejected.
RULES = {
    "symbols": r"length(text) - length(translate(text, '#*$%&|<>', '')) > 0.05 * length(text)",
    "repeated_lines": r"size(array_distinct(split(text, '\n'))) < 0.5 * size(split(text, '\n'))",
    "capitals": "length(text) - length(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', '')) > 0.4 * length(text)",
    "few_letters": r"length(regexp_replace(text, '[^\\p{L}]+', '')) < 0.5 * length(text)",
    "long_words": r"regexp_count(text, '[ \\t\\n]+') < length(text) / 30.0 - 1",
}


def with_measures(docs: DataFrame) -> DataFrame:
    """Add counts of each text: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words.

    Words are runs of characters other than space and the control characters 9 to 13; word_chars are the
    characters in them; n_symbols counts # * $ % & | < and >; n_dup_lines the lines with a word that equal an
    earlier line; n_repeat_words the words that lie in a window of three words found more than once.  A null or
    empty text has zeros.  All other columns stay; older columns with these names are replaced.
    """
    new = {"n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"}
    old = [name for name in docs.columns if name.lower() not in new]
    step = docs.select(F.struct(*[F.col(f"`{name}`") for name in old]).alias("old"), F.coalesce("text", F.lit("")).alias("text"))
    step = step.withColumn("plain", F.trim(F.translate("text", _SPACES, " " * len(_SPACES))))
    step = step.select("old", F.expr("IF(plain = '', array(), split(plain, ' +'))").alias("words"),
                       (F.length("text") - F.length(F.translate("text", "#*$%&|<>", ""))).alias("n_symbols"),
                       F.expr(r"filter(split(text, '\n'), line -> line RLIKE '[^ \\t\\n\\x0B\\f\\r]')").alias("lines"),
                       F.length(F.translate("plain", " ", "")).alias("word_chars"))
    step = step.select("old", "word_chars", "n_symbols", F.size("words").alias("n_words"), (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
                       F.expr("IF(size(words) < 3, array(), transform(sequence(0, greatest(size(words), 3) - 3), i -> xxhash64(get(words, i), get(words, i + 1), get(words, i + 2))))").alias("windows"))
    # Only texts that repeat a window need their places: equal windows meet by sorting.
    step = step.withColumn("placed", F.expr("CASE WHEN size(array_distinct(windows)) < size(windows) THEN sort_array(transform(windows, (w, i) -> struct(w, i))) END"))
    step = step.withColumn("repeats", F.expr("""sort_array(transform(filter(placed, (x, k) ->
        coalesce(get(placed, k - 1).w = x.w, false) OR coalesce(get(placed, k + 1).w = x.w, false)), x -> x.i))"""))
    repeated = F.expr("coalesce(aggregate(transform(repeats, (p, k) -> least(3, coalesce(get(repeats, k + 1), p + 3) - p)), 0, (a, b) -> a + b), 0)")
    return step.select("old.*", *[F.col(name).cast("long") for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines")], repeated.cast("long").alias("n_repeat_words"))


def order_rules(docs: DataFrame, rules: dict[str, str], sample_texts: int = 2_000) -> list[str]:
    """Names of the rules, those that reject most texts per second of work first.

    Cost and selectivity are measured on a sample of about `sample_texts` texts, drawn by a hash.  With no
    texts the order is that of `rules`.
    """
    checkpoint_root(docs.sparkSession)
    total = docs.count()
    share = min(1.0, sample_texts / total) if total else 1.0
    sample = docs.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) <= int(1_000_003 * share)).select("text").checkpoint()

    def measured(condition: str) -> tuple[int, float]:
        began = time.monotonic()
        rejected = sample.where(condition).count()
        return rejected, time.monotonic() - began

    measured("length(text) < 0")  # starts the work, so that the next figures compare
    _, idle = measured("length(text) < 1")
    worth = {}
    for name, condition in rules.items():
        rejected, seconds = measured(condition)
        worth[name] = rejected / max(seconds - idle, 1e-3)
    return sorted(rules, key=lambda name: -worth[name])


def first_rejection(rules: dict[str, str], order: list[str]):
    """A column with the name of the first rule, in this order, that rejects a text; null if none does."""
    chain = F
    for name in order:
        chain = chain.when(F.expr(rules[name]), F.lit(name))
    return F.lit(None).cast("string") if chain is F else chain


def judge_quality(docs: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """Add the counts of `with_measures`, base_failed, rejected_by and kept.

    base_failed marks texts of under 50 words and those of which over half the words lie in repeated windows.  The
    cascade judges the others: kept is true if nothing drops a text, else rejected_by names the first rule in the order of `rules` that does.  A null
    text fails.  Older columns with these names are replaced.
    """
    order = order_rules(docs, rules)
    measured = with_measures(docs).withColumn("base_failed", F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words"))
    # The measured order decides how soon a text is dropped, not which rule is named.
    dropped = ~F.col("base_failed") & first_rejection(rules, order).isNotNull()
    judged = measured.withColumn("rejected_by", F.when(dropped, first_rejection(rules, list(rules))))
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rejected_by").isNull())
