"""DuckDB SQL equivalents of the training log queries."""

_WITH_VALID_OUTPUTS = """
WITH usable AS (
    SELECT DISTINCT * REPLACE (logits::DOUBLE[] AS logits) FROM network_outputs
    WHERE len(logits) > 0 AND len(list_filter(logits, lambda x: isfinite(x))) = len(logits)
),
classes AS (
    SELECT output_id, class, logit - max(logit) OVER (PARTITION BY output_id) AS shifted,
        row_number() OVER (PARTITION BY output_id ORDER BY logit DESC, class) AS rank
    FROM (
        SELECT output_id, unnest(logits) AS logit, (generate_subscripts(logits, 1) - 1)::INT AS class FROM usable
    )
),
scored AS (SELECT *, shifted - ln(sum(exp(shifted)) OVER (PARTITION BY output_id)) AS log_p FROM classes),
judged AS (
    SELECT output_id, run_id, task, epoch_no, phase, true_class, count(*) AS n_classes,
        arg_min(class, rank) AS predicted, max(rank) FILTER (class = true_class) AS true_rank,
        -IF(task = 'card', 1, 0.9) * max(log_p) FILTER (class = true_class)
            - IF(task = 'card', 0, 0.1) * avg(log_p) AS loss
    FROM usable JOIN scored USING (output_id)
    GROUP BY output_id, run_id, task, epoch_no, phase, true_class HAVING true_rank IS NOT NULL
),
validated AS (FROM judged WHERE phase = 'val')"""

TOP_CLASSES = f"""{_WITH_VALID_OUTPUTS}
SELECT output_id, arg_min(class, rank) AS predicted, list(class ORDER BY rank) AS top_classes,
    list(exp(log_p) ORDER BY rank) AS top_probabilities,
    string_agg(class, ' ' ORDER BY rank) FILTER (rank <= 3) AS top3_text
FROM scored WHERE rank <= 5 GROUP BY output_id
"""

BINARY_METRICS = f"""{_WITH_VALID_OUTPUTS}
SELECT run_id, epoch_no, phase,
    count(*) FILTER (true_class = 1 AND predicted = 1) AS tp,
    count(*) FILTER (true_class = 0 AND predicted = 1) AS fp,
    count(*) FILTER (true_class = 1 AND predicted = 0) AS fn,
    count(*) FILTER (true_class = 0 AND predicted = 0) AS tn,
    100 * (tp + tn) / count(*) AS accuracy_pct, coalesce(tp / nullif(tp + fp, 0), 0) AS precision_score,
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall_score,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_score
FROM judged WHERE n_classes = 2 GROUP BY run_id, epoch_no, phase
"""

LAST_CONFUSION_MATRICES = f"""{_WITH_VALID_OUTPUTS},
last AS (FROM validated QUALIFY epoch_no = max(epoch_no) OVER (PARTITION BY run_id)),
runs AS (SELECT run_id, epoch_no, range(max(n_classes))::INT[] AS classes FROM last GROUP BY ALL),
cells AS (SELECT *, unnest(classes) AS predicted FROM (SELECT *, unnest(classes) AS true_class FROM runs))
SELECT run_id, true_class, predicted, epoch_no, count(output_id) AS n
FROM cells LEFT JOIN last USING (run_id, epoch_no, true_class, predicted) GROUP BY ALL
"""

RANKING_METRICS = f"""{_WITH_VALID_OUTPUTS}
SELECT run_id, epoch_no, count(*) AS n, avg(IF(true_rank <= 3, 1 / true_rank, 0)) AS map_at_3,
    avg((true_rank = 1)::INT) AS top1_accuracy, avg((true_rank <= 5)::INT) AS top5_accuracy
FROM validated GROUP BY ALL
"""

TRAINING_HISTORY = f"""{_WITH_VALID_OUTPUTS}
SELECT run_id, epoch_no, avg(loss) FILTER (phase = 'train') AS train_loss,
    avg((true_rank = 1)::INT) FILTER (phase = 'train') AS train_acc,
    avg(loss) FILTER (phase = 'val') AS val_loss, avg((true_rank = 1)::INT) FILTER (phase = 'val') AS val_acc
FROM judged WHERE phase IN ('train', 'val') GROUP BY ALL
"""

EARLY_STOPPING = f"""{_WITH_VALID_OUTPUTS},
epochs AS (
    SELECT run_id, epoch_no, round(avg(loss), 9) AS epoch_loss,
        coalesce(epoch_loss < min(epoch_loss) OVER earlier, true) AS improves
    FROM validated GROUP BY run_id, epoch_no
    WINDOW earlier AS (PARTITION BY run_id ORDER BY epoch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
stops AS (
    SELECT run_id, coalesce(min(epoch_no) FILTER (stale), max(epoch_no)) AS stop_epoch,
        bool_or(stale) AS stopped_early
    FROM (
        SELECT *, NOT bool_or(improves) OVER (PARTITION BY run_id ORDER BY epoch_no ROWS 4 PRECEDING) AS stale
        FROM epochs
    ) GROUP BY run_id
)
SELECT run_id, max(epoch_no) AS best_epoch, min(epoch_loss) AS best_loss, stop_epoch, stopped_early
FROM epochs JOIN stops USING (run_id) WHERE improves AND epoch_no <= stop_epoch GROUP BY ALL
"""

BEST_SCORE_SUMMARY = f"""{_WITH_VALID_OUTPUTS},
best AS (
    SELECT task, run_id, epoch_no, count(*) FILTER (true_rank = 1) / count(*) AS accuracy
    FROM validated GROUP BY task, run_id, epoch_no
    QUALIFY row_number() OVER (PARTITION BY task, run_id ORDER BY accuracy DESC, epoch_no) = 1
)
SELECT task, count(*) AS n_runs, avg(accuracy) AS mean_accuracy, stddev_pop(accuracy) AS std_accuracy,
    avg(epoch_no) AS mean_best_epoch
FROM best GROUP BY task
"""
