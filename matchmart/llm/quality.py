"""Quality rules for texts, applied as a cascade that stops at the first rule broken.

Each rule is an SQL condition that rejects a text. Rules cost different amounts to test and
reject different shares, so every rule is first run on a sample, which gives both, and the
rules are ordered by share rejected per second. The order affects the work only: a text is
kept if no rule rejects it, whatever the order.

Everything is counted within its row by built-in functions, so no row leaves its partition.

Defined results: NULL counts as a text without words, which is rejected; repeated rows get
equal results; an empty table leaves the rules in their listed order.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS = 2000
WINDOW = 5
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Name and condition for rejection, over ``text`` and the counts of ``text_counts``.
RULES = {
    # Symbols where prose has none: markup, tables, code.
    "symbols": "n_symbols > 0.1 * n_words",
    # Word lengths that no prose has.
    "word_length": "word_chars < 2 * n_words OR word_chars > 16 * n_words",
    # Mostly repeated lines: menus, logs.
    "repeated_lines": r"n_dup_lines > 0.3 * size(split(text, '\n'))",
    # More than one exclamation mark to five words.
    "exclamations": "regexp_count(text, '!') > 0.2 * n_words",
    # Mostly capitals.
    "capitals": r"2 * regexp_count(text, '\\p{Lu}') > regexp_count(text, '\\p{L}')",
    # Few letters: numbers, separators.
    "letters": r"regexp_count(text, '\\p{L}') < 0.6 * word_chars",
}


def _let(name: str, value: str, body: str) -> str:
    """SQL: ``body`` with ``name`` standing for ``value``, which is computed once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _repeated_words() -> str:
    """SQL: the words covered by windows (hashes in ``_windows``) that occur more than once.

    Sorted with their places, equal windows are neighbours. The places of repeated windows,
    in order again, cover WINDOW words each, less those that the one before covers too.
    """
    repeated = ("(k > 0 AND s[k - 1].w = s[k].w) OR (k < size(s) - 1 AND s[k + 1].w = s[k].w)")
    places = _let("s", "array_sort(transform(_windows, (w, i) -> struct(w AS w, i AS i)))",
                  "array_sort(transform(filter(sequence(0, size(s) - 1),"
                  f" k -> {repeated}), k -> s[k].i))")
    return (f"aggregate({places}, struct(-{WINDOW} AS last, 0 AS n), (a, i) ->"
            f" struct(i AS last, a.n + least({WINDOW}, i - a.last) AS n), a -> a.n)")


def text_counts(df: DataFrame, text: str = "text") -> DataFrame:
    """Add the ``COUNTS`` of a text as longs; columns with their names are replaced.

    ``n_words``: runs without white space; ``word_chars``: characters in them;
    ``n_symbols``: characters of ``#*$%&|<>``; ``n_dup_lines``: lines with a word that equal
    an earlier line; ``n_repeat_words``: words within five-word windows found twice or more
    (windows are compared by a 64-bit hash).
    """
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    bare = F.btrim(whole, F.lit(" \t\n\v\f\r"))
    at = ", ".join(f"_words[i + {k}]" for k in range(WINDOW))
    kept = [c for c in df.columns if c not in COUNTS]
    return (df.select(*kept, whole.alias("_text"), bare.alias("_bare"))
            .withColumn("_words", F.expr(
                r"IF(_bare = '', CAST(array() AS array<string>), split(_bare, '[\\x20\\x09-\\x0D]+'))"))
            .withColumn("_windows", F.expr(
                f"IF(size(_words) < {WINDOW}, CAST(array() AS array<long>), transform("
                f"sequence(0, greatest(size(_words) - {WINDOW}, 0)), i -> xxhash64({at})))"))
            .withColumn("_lines", F.expr(
                r"filter(split(_text, '\n'), l -> l RLIKE '[^\\x20\\x09-\\x0D]')"))
            .select(*kept, *(F.expr(sql).cast("long").alias(name) for name, sql in zip(COUNTS, (
                "size(_words)", "length(array_join(_words, ''))",
                "regexp_count(_text, '[#*$%&|<>]')", "size(_lines) - size(array_distinct(_lines))",
                f"IF(size(array_distinct(_windows)) = size(_windows), 0, {_repeated_words()})")))))


def rule_order(df: DataFrame, rules: dict[str, str] = RULES, rows: int = SAMPLE_ROWS) -> list[str]:
    """Names of the rules, the most rejections per second first, measured on a sample."""
    fraction = min(1.0, 2.0 * rows / max(df.count(), 1))
    sample = text_counts(df.select("text").sample(fraction, seed=7).limit(rows)).persist()
    try:
        if not sample.count():
            return list(rules)

        def measured(condition: str) -> tuple[float, int]:
            test = sample.agg(F.count_if(F.expr(condition)))
            times = []
            for _ in range(2):
                start = time.perf_counter()
                rejected = test.first()[0]
                times.append(time.perf_counter() - start)
            return min(times), rejected

        idle = measured("n_words < 0")[0]
        worth = {}
        for name, condition in rules.items():
            cost, rejected = measured(condition)
            worth[name] = rejected / max(cost - idle, 1e-3)
        return sorted(rules, key=worth.get, reverse=True)
    finally:
        sample.unpersist()


def cascade(df: DataFrame, rules: dict[str, str] = RULES, first: str = "n_words = 0",
            out: str = "rejected_by") -> DataFrame:
    """Add the counts of ``text`` and ``out``: the first rule that rejects it, NULL if kept.

    Texts for which the condition ``first`` holds are rejected before any rule is tried.
    """
    steps = " ".join(f"WHEN {rules[name]} THEN '{name}'" for name in rule_order(df, rules))
    return text_counts(df).withColumn(out, F.expr(f"CASE WHEN {first} THEN 'first' {steps} END"))
