"""Quality rules kept as a ledger: every rule is evaluated once per document and stored as
one bit beside the measurements, and policies are masks over those bits.

Changing a policy, comparing two versions or asking what a single rule costs reads the
narrow ledger; the texts are not measured again.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.expressions import WORD_GAP, let, positions, words

WINDOW = 5


@dataclass(frozen=True)
class Rule:
    """A named test over the measurements; true means that the document fails it."""

    name: str
    fails: Column | str


@dataclass(frozen=True)
class Policy:
    """A version of the filter: the rules whose failure rejects a document."""

    version: str
    rejects: tuple[str, ...]


RULES = (
    Rule("too_few_words", "n_words < 10"),
    Rule("repeated_passages", "100 * n_repeat_words > 20 * n_words"),
    Rule("many_symbols", "20 * n_symbols > word_chars"),
    Rule("shouting", "10 * n_capitals > 4 * word_chars and n_words >= 10"),
    Rule("repeated_lines", "2 * n_dup_lines > n_lines"),
    Rule("long_words", "word_chars > 40 * n_words"),
)
BASE_POLICY = Policy("base", ("too_few_words", "repeated_passages"))
DEFAULT_POLICY = Policy(
    "2", ("too_few_words", "repeated_passages", "many_symbols", "shouting")
)


def _count_of(text: Column, characters: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{characters}]+", "")).cast("bigint")


def _repeated_words(word: Column) -> Column:
    """Words inside five-word windows that occur twice or more, the first one included.

    Windows are compared by 64-bit hash. Only a text with a repeat sorts its windows; the
    covered words then follow from the distances between repeated windows.
    """

    def covered(window: Column) -> Column:
        ordered = F.sort_array(
            F.transform(window, lambda h, i: F.struct(h.alias("h"), i.alias("at")))
        )
        repeats = let(ordered, lambda o: F.filter(o, lambda x, i: (
            F.coalesce(F.get(o, i + 1)["h"] == x["h"], F.lit(False))
            | F.coalesce(F.when(i > 0, F.get(o, i - 1)["h"]) == x["h"], F.lit(False))
        )))
        return let(
            F.sort_array(F.transform(repeats, lambda x: x["at"])),
            lambda at: F.aggregate(
                F.transform(at, lambda x, i: F.least(
                    F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - x, F.lit(WINDOW))
                )),
                F.lit(0).cast("bigint"), lambda total, x: total + x,
            ),
        )

    windows = F.transform(
        positions(0, F.size(word) - WINDOW),
        lambda i: F.xxhash64(*[F.get(word, i + k) for k in range(WINDOW)]),
    )
    return let(windows, lambda window: F.when(
        F.size(F.array_distinct(window)) < F.size(window), covered(window)
    ).otherwise(F.lit(0).cast("bigint")))


def measurements(text: Column) -> Column:
    """All measurements of one text as a struct; a null text measures like an empty one."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.regexp_replace(x, WORD_GAP, "") != "")
    line_counts = let(lines, lambda x: F.struct(
        F.size(x).cast("bigint").alias("n"),
        (F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("again"),
    ))
    by_word = let(words(text), lambda w: F.struct(
        F.size(w).cast("bigint").alias("n"),
        F.length(F.array_join(w, "")).cast("bigint").alias("chars"),
        _repeated_words(w).alias("again"),
    ))
    return let(by_word, lambda w: let(line_counts, lambda n: F.struct(
        w["n"].alias("n_words"),
        w["chars"].alias("word_chars"),
        _count_of(text, "#*$%&|<>").alias("n_symbols"),
        _count_of(text, "A-Z").alias("n_capitals"),
        n["n"].alias("n_lines"),
        n["again"].alias("n_dup_lines"),
        w["again"].alias("n_repeat_words"),
    )))


def quality_ledger(
    docs: DataFrame, rules: tuple[Rule, ...] = RULES,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """One row per row of ``docs``: its id, the measurements and ``failed_rules``, whose bit
    k is set when the text fails ``rules[k]``.

    A null or empty text has no words and fails by its counts. Repeated rows give repeated
    rows, an empty table an empty ledger, and other columns are ignored.
    """
    if len(rules) > 63:
        raise ValueError("a ledger holds 63 rules at most")
    # The one-row inline keeps the measurements in one place: rules read their values
    # instead of measuring the text again.
    measured = docs.select(
        F.col(id_col).alias("doc_id"), F.inline(F.array(measurements(F.col(text_col))))
    )
    bits = [
        F.when(F.expr(r.fails) if isinstance(r.fails, str) else r.fails, F.lit(1 << k))
        .otherwise(F.lit(0)).cast("bigint")
        for k, r in enumerate(rules)
    ]
    return measured.withColumn("failed_rules", reduce(Column.bitwiseOR, bits))


def policy_mask(policy: Policy, rules: tuple[Rule, ...] = RULES) -> int:
    """The bits whose failure rejects a document under ``policy``."""
    names = [r.name for r in rules]
    if unknown := set(policy.rejects) - set(names):
        raise ValueError(f"policy {policy.version} names unknown rules: {sorted(unknown)}")
    return sum(1 << names.index(name) for name in set(policy.rejects))


def passes(policy: Policy, rules: tuple[Rule, ...] = RULES) -> Column:
    """Whether a ledger row is kept under ``policy``."""
    return F.col("failed_rules").bitwiseAND(F.lit(policy_mask(policy, rules))) == 0


def ablations(
    ledger: DataFrame, policy: Policy = DEFAULT_POLICY, rules: tuple[Rule, ...] = RULES
) -> DataFrame:
    """What each rule of a policy costs: documents that fail it, and documents that it
    alone rejects, which dropping the rule would bring back.

    Rows are first counted per combination of failed rules, so the shuffle carries one row
    per task and combination, not one per document.
    """
    mask = policy_mask(policy, rules)
    patterns = ledger.groupBy(
        F.col("failed_rules").bitwiseAND(F.lit(mask)).alias("failed")
    ).agg(F.count("*").alias("n"))
    named = F.array(*[
        F.struct(F.lit(r.name).alias("rule"), F.lit(1 << k).cast("bigint").alias("bit"))
        for k, r in enumerate(rules) if mask >> k & 1
    ])
    return patterns.select("failed", "n", F.inline(named)).groupBy("rule").agg(
        F.coalesce(F.sum(F.when(F.col("failed").bitwiseAND(F.col("bit")) != 0, F.col("n"))), F.lit(0)).alias("n_failed"),
        F.coalesce(F.sum(F.when(F.col("failed") == F.col("bit"), F.col("n"))), F.lit(0)).alias("n_only_this"),
    )
