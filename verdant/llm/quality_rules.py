"""Quality rules as one short-circuit cascade of column expressions.

All text measures are built-in functions, so rules run inside Spark's own engine. Rules only ever reject; a document
is kept when none does, so their order changes nothing but the cost. It is chosen on a sample: each rule's running
time and the share of documents that it rejects are measured there, and the rules run by rejection per cost, each
only on the documents that the rules before it let pass.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.llm.storage import stored

_SPACE = r"[\\x20\\x09-\\x0D]"
_WINDOW = 8
_ROUNDS = 20
_LEAST_SECONDS = 0.001

_BASE_FAILED = "n_words < 20 or 100 * n_repeat_words > 30 * n_words"

# Rules over the measures and the text; true rejects a document that passed the base rules.
RULES = {
    "odd_word_length": "word_chars < 2 * n_words or word_chars > 20 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * size(_lines)",
    "shouting": "2 * length(regexp_replace(_text, '[^\\\\p{Lu}]+', '')) > word_chars",
    "exclamations": "10 * (length(_text) - length(replace(_text, '!', ''))) > 3 * n_words",
    "no_letters": "2 * length(regexp_replace(_text, '[^\\\\p{L}]+', '')) < word_chars",
}


def measure_texts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add what the rules look at: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``.

    ``n_dup_lines`` counts lines with a word that equal an earlier line; ``n_repeat_words`` counts words inside runs
    of eight words that occur twice or more in the text. A null text counts as empty.
    """
    n = _WINDOW
    return (
        docs.withColumn("_text", F.coalesce(F.col(text_col), F.lit("")))
        .withColumn("_words", F.expr(f"array_remove(split(_text, '{_SPACE}+'), '')"))
        .withColumn("_lines", F.expr(r"filter(split(_text, '\n'), x -> x rlike '[^\\x20\\x09-\\x0D]')"))
        .withColumn("_runs", F.expr(f"case when size(_words) > {n} then transform(sequence(1, size(_words) - {n - 1}), i -> xxhash64(slice(_words, i, {n}))) end"))
        .withColumn("_placed", F.expr("case when size(array_distinct(_runs)) < size(_runs) then array_sort(transform(_runs, (x, i) -> struct(x, i))) end"))
        .withColumn(
            "_again",
            F.expr("array_sort(transform(filter(_placed, (r, i) -> r.x = get(_placed, i - 1).x or r.x = get(_placed, i + 1).x), r -> r.i))"),
        )
        .withColumn("n_words", F.expr("cast(size(_words) as long)"))
        .withColumn("word_chars", F.expr("cast(length(array_join(_words, '')) as long)"))
        .withColumn("n_symbols", F.expr("cast(length(_text) - length(regexp_replace(_text, '[#*$%&|<>]+', '')) as long)"))
        .withColumn("n_dup_lines", F.expr("cast(size(_lines) - size(array_distinct(_lines)) as long)"))
        .withColumn(
            "n_repeat_words",
            F.expr(
                f"coalesce(aggregate(_again, struct(0L as covered, -{n} as last), "
                f"(a, i) -> struct(a.covered + least({n}, i - a.last) as covered, i as last), a -> a.covered), 0L)"
            ),
        )
    )


def rejections(measured: DataFrame, rules: dict[str, str]) -> dict[tuple[str, ...], int]:
    """How many rows each set of rules rejects together; one row a set, so never more than the sample has."""
    broken = F.array_compact(F.array(*(F.when(F.expr(rule), F.lit(name)) for name, rule in rules.items()), F.lit(None).cast("string")))
    return {tuple(r.broken): r["count"] for r in measured.groupBy(broken.alias("broken")).count().collect()}


def running_times(measured: DataFrame, rules: dict[str, str]) -> dict[str, float]:
    """Seconds that each rule adds to a job over the rows, each judged many times so that the job's own start is small."""
    many = measured.withColumn("_round", F.explode(F.sequence(F.lit(1), F.lit(_ROUNDS))))

    def seconds(rule: str) -> float:
        began = time.perf_counter()
        many.agg(F.count_if(F.expr(rule))).first()
        return time.perf_counter() - began

    seconds("_round > 0")
    alone = seconds("_round > 0")
    return {name: max(seconds(rule) - alone, _LEAST_SECONDS) for name, rule in rules.items()}


def cheapest_order(rejected: dict[tuple[str, ...], int], costs: dict[str, float]) -> list[str]:
    """The rules by rejected rows per cost, each counted on the rows that the rules before it let pass."""
    order, left = [], dict(rejected)
    while len(order) < len(costs):
        open_rules = [name for name in costs if name not in order]
        order.append(max(open_rules, key=lambda name: (sum(n for broken, n in left.items() if name in broken) / costs[name], -costs[name])))
        left = {broken: n for broken, n in left.items() if order[-1] not in broken}
    return order


def apply_quality_rules(docs: DataFrame, rules: dict[str, str] | None = None, text_col: str = "text", sample_rows: int = 2000) -> DataFrame:
    """Add the measures, ``base_failed`` and ``kept`` to each document.

    ``base_failed``: fewer than 20 words, or over 30 % of them in repeated runs. ``kept``: neither that nor any rule.
    The order of the rules comes from a sample of about ``sample_rows`` documents and doesn't change the result.
    Null and empty texts fail. Columns that have the name of a measure or verdict are replaced; all others stay. Repeated rows are judged alike; an empty table gives no rows.
    """
    rules = RULES if rules is None else rules
    rows = docs.count()
    sample = stored(measure_texts(docs.select(F.col(text_col).alias("text")).sample(min(1.0, sample_rows / max(rows, 1)), seed=1)).drop("_words", "_runs", "_placed", "_again"), "rule-sample")
    cascade = F.when(F.col("base_failed"), False)
    passed = sample.filter(f"not ({_BASE_FAILED})")
    for name in cheapest_order(rejections(passed, rules), running_times(passed, rules)):
        cascade = cascade.when(F.expr(rules[name]), False)
    return (
        measure_texts(docs, text_col)
        .withColumn("base_failed", F.expr(_BASE_FAILED))
        .withColumn("kept", cascade.otherwise(True))
        .drop("_text", "_words", "_runs", "_placed", "_again", "_lines")
    )


def quality_rule_report(docs: DataFrame) -> DataFrame:
    """Per document, its measures and verdict."""
    judged = apply_quality_rules(docs.select("doc_id", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
