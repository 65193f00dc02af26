"""Rule operators: ordered edits, keyword rules and routing, each fused into one projection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmap.config import Alias, KeywordRule, Strip
from cohortmap.functions.text import contains_any, strip_phrase, text_equal_any


def apply_aliases(c: Column, sources: Sequence[str], target: str) -> Column:
    """Rewrite a whole value text-equal to one of ``sources`` to ``target``."""
    return F.when(text_equal_any(c, sources), F.lit(target)).otherwise(c)


def apply_edits(df: DataFrame, steps: Sequence[Alias | Strip]) -> DataFrame:
    """Apply ordered alias and strip edits to their columns as one projection."""
    exprs: dict[str, Column] = {}
    for step in steps:
        cur = exprs.get(step.column, F.col(step.column))
        if isinstance(step, Alias):
            exprs[step.column] = apply_aliases(cur, step.sources, step.target)
        else:
            exprs[step.column] = strip_phrase(cur, step.phrase)
    return df.withColumns(exprs)


def edit_column(c: Column, column: str, steps: Sequence[Alias | Strip]) -> Column:
    """The edits of ``steps`` that target ``column``, applied in order to expression ``c``."""
    for step in steps:
        if step.column != column:
            continue
        c = apply_aliases(c, step.sources, step.target) if isinstance(step, Alias) \
            else strip_phrase(c, step.phrase)
    return c


def rule_matches(rule: KeywordRule) -> Column:
    """True when the rule's lines contain one of its needles (never NULL)."""
    return contains_any(rule.lines, rule.needles)


def rule_precedence(rules: Sequence[KeywordRule]) -> list[KeywordRule]:
    """Rules in the order a first-match chain must test them.

    Rules are applied in number order as updates: a guarded rule only fills an
    unplaced row, an overriding rule replaces whatever is there. So the last
    overriding rule that matches wins, and otherwise the first guarded one.
    """
    overriding = [r for r in rules if r.overriding]
    guarded = [r for r in rules if not r.overriding]
    return list(reversed(overriding)) + guarded


def _sql_text(value: str) -> str:
    """``value`` as a Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _rule_test_sql(rule: KeywordRule) -> str:
    tests = [f"contains(lower(`{line}`), {_sql_text(n.lower())})" for line in rule.lines for n in rule.needles]
    return f"coalesce({' OR '.join(tests)}, false)"


def classify_by_rules(rules: Sequence[KeywordRule]) -> Column:
    """struct(rule, district, subdistrict) of the winning rule; all NULL when none matches.

    The chain is one CASE expression over the address line columns, tested in
    ``rule_precedence`` order; it is written as a single SQL expression so
    that building it costs one call, however many rules there are.
    """
    whens = " ".join(
        f"WHEN {_rule_test_sql(r)} THEN named_struct('rule', {int(r.number)}, "
        f"'district', {_sql_text(r.district)}, 'subdistrict', {_sql_text(r.subdistrict)})"
        for r in rule_precedence(rules))
    empty = ("named_struct('rule', CAST(NULL AS INT), 'district', CAST(NULL AS STRING), "
             "'subdistrict', CAST(NULL AS STRING))")
    return F.expr(f"CASE {whens} ELSE {empty} END")


def route_rows(routes: Sequence[tuple[str, Column]], default: str) -> Column:
    """Name of the first route whose predicate holds; ``default`` otherwise.

    A NULL predicate counts as false, so every row lands in exactly one route.
    """
    chain = None
    for name, pred in routes:
        p = F.coalesce(pred, F.lit(False))
        chain = F.when(p, F.lit(name)) if chain is None else chain.when(p, F.lit(name))
    return chain.otherwise(F.lit(default))


def recode_values(c: Column | str, mapping: dict[str, Sequence[str]]) -> Column:
    """Searched recode: a value text-equal to one listed under a label becomes that label;
    other values, and NULL, pass through unchanged."""
    col = F.col(c) if isinstance(c, str) else c
    chain = None
    for label, sources in mapping.items():
        test = text_equal_any(col, sources)
        chain = F.when(test, F.lit(label)) if chain is None else chain.when(test, F.lit(label))
    return col if chain is None else chain.otherwise(col)


def assign_labels(df: DataFrame, labels: dict[str, str], where: Column | None = None) -> DataFrame:
    """Set columns to constant labels, on every row or only where ``where`` holds."""
    if where is None:
        return df.withColumns({c: F.lit(v) for c, v in labels.items()})
    cond = F.coalesce(where, F.lit(False))
    return df.withColumns({c: F.when(cond, F.lit(v)).otherwise(F.col(c)) for c, v in labels.items()})
