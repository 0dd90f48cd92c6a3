"""Quality rules kept as a ledger: each rule is evaluated once per document and
stored as one bit, with the measurements behind it. Policies are bit masks over
the ledger, so changing or comparing them never reads the texts again.

Everything here is DataFrame functions only; the texts never leave the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPACE = r"[\x20\x09-\x0D]+"
_SYMBOLS = r"[^#*$%&|<>]+"
WINDOW = 8


@dataclass(frozen=True)
class Rule:
    """A rule's bit and the condition, over the measurement columns, under which a document fails it."""

    name: str
    bit: int
    fails: Column


@dataclass(frozen=True)
class Policy:
    """A version of what is kept: documents that fail none of ``rejects``."""

    version: str
    rejects: tuple[str, ...] = field(default=())


def rules() -> list[Rule]:
    """The rules in bit order. Never renumber them: stored ledgers carry the bits."""
    c = F.col
    return [
        Rule("few_words", 0, c("n_words") < 20),
        Rule("repeated_words", 1, 100 * c("n_repeat_words") > 30 * c("n_words")),
        Rule("symbols", 2, 10 * c("n_symbols") > c("word_chars")),
        Rule("repeated_lines", 3, (10 * c("n_dup_lines") > 3 * c("n_lines")) & (c("n_dup_lines") > 1)),
        Rule("short_words", 4, c("word_chars") < 2 * c("n_words")),
        Rule("long_words", 5, c("word_chars") > 25 * c("n_words")),
    ]


BASE_RULES = ("few_words", "repeated_words")
POLICIES = (
    Policy("base", BASE_RULES),
    Policy("standard", (*BASE_RULES, "symbols", "repeated_lines", "short_words", "long_words")),
)


def mask(policy: Policy) -> int:
    bits = {r.name: 1 << r.bit for r in rules()}
    return sum(bits[name] for name in policy.rejects)


def _once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns behind a one-row generator, which keeps the optimizer from
    copying their expressions into every place that uses them."""
    made = F.struct(*(c.alias(n) for n, c in columns.items()))
    return df.select("*", F.inline(F.array(made)))


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id`` with ``n_words``, ``word_chars``, ``n_symbols``, ``n_lines``, ``n_dup_lines``
    and ``n_repeat_words``, a row for each row of ``docs``.

    Words are runs of anything but ASCII white space. ``n_repeat_words`` counts the
    words inside 8-word windows that a text has twice or more. A null or empty
    text measures 0 everywhere."""
    keep = ["doc_id"]
    df = _once(docs.select(*keep, F.coalesce("text", F.lit("")).alias("_t")), _w=F.array_remove(F.split("_t", _SPACE), ""))
    df = _once(
        df.select(
            *keep,
            F.size("_w").cast("long").alias("n_words"),
            F.length(F.array_join("_w", "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace("_t", _SYMBOLS, "")).cast("long").alias("n_symbols"),
            F.transform("_w", lambda w: F.xxhash64(w)).alias("_h"),
            F.filter(F.split("_t", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("_l"),
        ),
        _g=F.when(
            F.size("_h") >= WINDOW,
            F.transform(
                F.sequence(F.lit(1), F.greatest(F.size("_h") - (WINDOW - 1), F.lit(1))),
                lambda i: F.xxhash64(F.slice("_h", i, WINDOW)),
            ),
        ).otherwise(F.array().cast("array<bigint>")),
    )
    df = df.select(
        *keep, "n_words", "word_chars", "n_symbols", "_g",
        F.size("_l").cast("long").alias("n_lines"),
        (F.size("_l") - F.size(F.array_distinct("_l"))).cast("long").alias("n_dup_lines"),
    )
    # Sorted by fingerprint, a window that occurs again stands beside its like.
    df = _once(
        df,
        _s=F.when(
            F.size(F.array_distinct("_g")) < F.size("_g"),
            F.sort_array(F.transform("_g", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ),
    )
    again = F.filter(
        F.transform(
            "_s",
            lambda x, i: F.when(
                (x["h"] == F.get("_s", i - 1)["h"]) | (x["h"] == F.get("_s", i + 1)["h"]), x["i"]
            ),
        ),
        lambda i: i.isNotNull(),
    )
    df = _once(df, _p=F.sort_array(again))
    covered = F.aggregate(
        F.transform("_p", lambda p, i: F.least(F.coalesce(F.get("_p", i + 1) - p, F.lit(WINDOW)), F.lit(WINDOW))),
        F.lit(0).cast("long"),
        lambda total, x: total + x,
    )
    return df.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long"))).drop("_g", "_s", "_p")


def ledger(docs: DataFrame) -> DataFrame:
    """:func:`measure` plus ``failures``: bit ``r.bit`` is set where the document fails rule ``r``."""
    bits = F.lit(0).cast("long")
    for r in rules():
        bits = bits.bitwiseOR(F.when(r.fails, F.lit(1 << r.bit).cast("long")).otherwise(F.lit(0).cast("long")))
    return measure(docs).withColumn("failures", bits)


def kept(policy: Policy) -> Column:
    """Whether a ledger row passes ``policy``."""
    return F.col("failures").bitwiseAND(F.lit(mask(policy)).cast("long")) == 0


def ablation(ledger: DataFrame, policies: tuple[Policy, ...] = POLICIES) -> DataFrame:
    """What each rule costs under each policy: ``(version, rule, n_kept, n_failing, n_only)``.

    ``n_kept`` documents pass the whole policy, ``n_failing`` fail the rule, and
    ``n_only`` fail no other rule of the policy, so dropping the rule would bring
    them back. Counts come from the distinct failure bits (at most one row for each
    combination of rules), not from the documents."""
    seen = ledger.groupBy("failures").agg(F.count("*").alias("n"))
    by_name = {r.name: r for r in rules()}
    out = []
    for p in policies:
        m = F.col("failures").bitwiseAND(F.lit(mask(p)).cast("long"))
        for name in p.rejects:
            bit = F.lit(1 << by_name[name].bit).cast("long")
            out.append(
                F.struct(
                    F.lit(p.version).alias("version"),
                    F.lit(name).alias("rule"),
                    F.when(m == 0, F.col("n")).otherwise(0).alias("n_kept"),
                    F.when(m.bitwiseAND(bit) != 0, F.col("n")).otherwise(0).alias("n_failing"),
                    F.when(m == bit, F.col("n")).otherwise(0).alias("n_only"),
                )
            )
    return (
        seen.select(F.inline(F.array(*out)))
        .groupBy("version", "rule")
        .agg(*(F.sum(c).alias(c) for c in ("n_kept", "n_failing", "n_only")))
    )
