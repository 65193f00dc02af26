"""DataFrame -> DataFrame operators that know nothing about the domain."""

from cohortmap.operators.lookup import conform_hierarchy, keyed_lookup
from cohortmap.operators.relational import (
    anti_join,
    best_per_key,
    bounded_broadcast,
    filter_nulls,
    filter_values,
    filtered_count,
    join_latest,
    latest_per_key,
    left_enrich,
    row_count_at_most,
    union_all,
    union_distinct,
)
from cohortmap.operators.rules import (
    apply_aliases,
    apply_edits,
    assign_labels,
    classify_by_rules,
    edit_column,
    recode_values,
    route_rows,
    rule_matches,
    rule_precedence,
)

__all__ = [
    "anti_join", "apply_aliases", "apply_edits", "assign_labels", "best_per_key", "bounded_broadcast",
    "classify_by_rules", "conform_hierarchy", "edit_column", "filter_nulls", "filter_values",
    "filtered_count", "join_latest", "keyed_lookup", "latest_per_key", "left_enrich",
    "recode_values", "route_rows", "row_count_at_most", "rule_matches", "rule_precedence",
     "union_all", "union_distinct",
]
