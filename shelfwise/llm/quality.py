"""Quality rules as a ledger of failure bits, and policies over it."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from shelfwise.llm.frames import add_columns

WHITE_SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
            "n_shouted_words")


def measure(text: str) -> tuple[int, ...]:
    """The values of MEASURES for one text.

    Words are what white space in ASCII separates. n_repeat_words counts the
    words in runs of three that the text has twice or more, n_dup_lines the
    lines with a word that equal an earlier line, n_shouted_words the words of
    three characters or more that have upper-case letters and no lower-case ones.
    """
    words = text.encode("utf-8", "surrogatepass").split()
    word_chars = len(text) - sum(map(text.count, WHITE_SPACE))
    runs = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(runs)) < len(runs):
        once, more = set(), set()
        for run in runs:
            (more if run in once else once).add(run)
        end = 0
        for i, run in enumerate(runs):
            if run in more:
                repeated += i + 3 - max(i, end)
                end = i + 3
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    letters = words if text.isascii() else [w.decode("utf-8", "surrogatepass") for w in words]
    shouted = sum(len(w) > 2 and w.isupper() for w in letters)
    return (len(words), word_chars, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)),
            repeated, len(lines), shouted)


@dataclass(frozen=True)
class Rule:
    """A document fails if ``failed``, a condition on MEASURES, is true."""

    name: str
    failed: str


# A rule's place is its bit, so new rules go to the end and none is ever removed.
RULES = (
    Rule("few_words", "n_words < 50"),
    Rule("repeated_words", "100 * n_repeat_words > 50 * n_words"),
    Rule("many_symbols", "100 * n_symbols > 30 * n_words"),
    Rule("repeated_lines", "100 * n_dup_lines > 50 * n_lines"),
    Rule("odd_word_length", "word_chars > 20 * n_words OR word_chars < 2 * n_words"),
    Rule("shouting", "100 * n_shouted_words > 50 * n_words"),
)

# Names of the rules that reject a document, by version of the policy.
POLICIES = {
    "basic": ("few_words", "repeated_words"),
    "strict": ("few_words", "repeated_words", "many_symbols", "repeated_lines", "odd_word_length",
               "shouting"),
}


def mask(names: tuple[str, ...], rules: tuple[Rule, ...] = RULES) -> int:
    """The bits of the named rules."""
    places = {rule.name: i for i, rule in enumerate(rules)}
    return sum(1 << places[name] for name in names)


def ledger(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """``docs`` with its measurements and failed_rules, one bit for each rule that it fails.

    Every rule is evaluated once, whatever policies read the ledger later. A
    NULL text counts as empty and has no words. Columns that are named like a
    measurement or failed_rules are replaced.
    """
    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        rows = [measure(t.as_py() or "") for t in batch.column(text)]
        return {name: pa.array([r[i] for r in rows], pa.int64()) for i, name in enumerate(MEASURES)}

    measured = add_columns(docs, compute, [StructField(m, LongType()) for m in MEASURES])
    bits = sum((F.when(F.expr(rule.failed), F.lit(1 << i)).otherwise(F.lit(0)).cast("long")
                for i, rule in enumerate(rules)), F.lit(0).cast("long"))
    return measured.withColumn("failed_rules", bits)


def passes(policy: tuple[str, ...], rules: tuple[Rule, ...] = RULES) -> Column:
    """Whether a row of the ledger fails none of the policy's rules."""
    return F.col("failed_rules").bitwiseAND(F.lit(mask(policy, rules))) == 0


def ablation(book: DataFrame, policy: tuple[str, ...], rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(rule, n_failed, n_only): per rule of a policy, its failures and what only it rejects.

    Without the rule the policy would keep n_only more documents. The ledger
    is counted once per set of failed rules; the rest works on these few rows.
    """
    chosen = mask(policy, rules)
    sets = book.groupBy(F.col("failed_rules").bitwiseAND(F.lit(chosen)).alias("bits")).count()
    each = F.explode(F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(mask((name,), rules)).alias("bit"))
                               for name in policy])).alias("r")
    hit = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    only = F.col("bits") == F.col("r.bit")
    return (sets.select("bits", "count", each).groupBy("r.rule")
            .agg(F.sum(F.when(hit, F.col("count")).otherwise(0)).alias("n_failed"),
                 F.sum(F.when(only, F.col("count")).otherwise(0)).alias("n_only")))
