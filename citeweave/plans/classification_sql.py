"""DuckDB reference SQL for testing the classification queries that do not use a trained model."""

from __future__ import annotations

from citeweave.plans.pairs_sql import PAIR_FEATURES, TRUE_LABELS

RULE_BASELINES = f"""
WITH tests AS (
    SELECT t.label = 1 AS linked,
           [title_dot > 0, same_author = 1, same_journal = 1,
            title_dot > 0 OR same_author = 1 OR same_journal = 1, true] AS votes
    FROM ({PAIR_FEATURES}) JOIN (SELECT DISTINCT * FROM ({TRUE_LABELS})) t USING (src, dst) WHERE fold = 'test'),
rules AS (SELECT unnest(['title', 'author', 'journal', 'any', 'always']) AS rule, unnest(range(1, 6)) AS number),
counts AS (
    SELECT rule, count(*) FILTER (linked AND votes[number]) AS tp, count(*) FILTER (NOT linked AND votes[number]) AS fp,
           count(*) FILTER (linked AND NOT votes[number]) AS fn,
           count(*) FILTER (NOT linked AND NOT votes[number]) AS tn
    FROM rules LEFT JOIN tests ON true GROUP BY rule)
SELECT *, tp / nullif(tp + fp, 0) AS precision, tp / nullif(tp + fn, 0) AS recall,
       if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS binary_f1,
       (binary_f1 * (tp + fn) + if(tn = 0, 0, 2 * tn / (2 * tn + fp + fn)) * (tn + fp))
           / nullif(tp + fp + fn + tn, 0) AS weighted_f1
FROM counts"""

TITLE_RULE_BINARY_SCORES = (
    f"SELECT * EXCLUDE (rule, weighted_f1) FROM ({RULE_BASELINES}) WHERE rule = 'title'"
)

TITLE_RULE_WEIGHTED_F1 = f"""
SELECT tp + fp + fn + tn AS test_rows, weighted_f1 FROM ({RULE_BASELINES}) WHERE rule = 'title'"""

FEATURE_SEPARATION = f"""
WITH features AS (
    SELECT unnest(['abstract_dot', 'title_dot', 'same_author', 'same_journal']) AS feature,
           unnest(range(1, 5)) AS number),
cells AS MATERIALIZED (
    SELECT feature, label, [abstract_dot, title_dot, same_author, same_journal][number] AS value
    FROM features LEFT JOIN ({PAIR_FEATURES}) ON label IN (0, 1)),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY feature ORDER BY round(value, 6))
              + (count(*) OVER (PARTITION BY feature, round(value, 6)) - 1) / 2 AS midrank
    FROM cells)
SELECT feature, count(*) FILTER (label = 1) AS linked_rows, count(*) FILTER (label = 0) AS unlinked_rows,
       avg(value) FILTER (label = 1) AS linked_mean, avg(value) FILTER (label = 0) AS unlinked_mean,
       stddev_pop(value) FILTER (label = 1) AS linked_stddev, stddev_pop(value) FILTER (label = 0) AS unlinked_stddev,
       (sum(midrank) FILTER (label = 1) - linked_rows * (linked_rows + 1) / 2)
           / nullif(linked_rows * unlinked_rows, 0) AS auc
FROM ranked GROUP BY feature"""
