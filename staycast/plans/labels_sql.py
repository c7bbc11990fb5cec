"""DuckDB SQL for the survival and spend labels."""

from staycast.plans.common_sql import COMPLETE_LABELS, TRAIN_ROWS, WEEK, bucket

SURVIVAL_LABELS = f"""
    SELECT *, (dense_rank() OVER (ORDER BY bucket) - 1)::INTEGER AS class_index
    FROM (
        SELECT acc_id, week, least(64, survival_time + 7 * (4 - week)) AS survival_days,
            {bucket("survival_days")} AS bucket
        FROM ({TRAIN_ROWS}) JOIN account_labels USING (acc_id) WHERE survival_time IS NOT NULL
    )"""

CLASS_DICTIONARY = f"""
    SELECT bucket, class_index, count(*) AS n_rows, count(DISTINCT acc_id) AS n_accounts,
        count(*) / sum(count(*)) OVER () AS row_share, min(count(*)) OVER () / count(*) AS keep_rate
    FROM ({SURVIVAL_LABELS}) GROUP BY bucket, class_index"""

FUTURE_PAYMENTS = f"""
    SELECT played.acc_id, played.week, count(amount_spent) AS n_payments,
        coalesce(sum(amount_spent), 0) AS future_payment
    FROM ({TRAIN_ROWS}) AS played
    LEFT JOIN (
        SELECT *, {WEEK} AS week FROM payment_log WHERE split = 'train' AND day <= 28 AND NOT isnan(amount_spent)
    ) AS paid ON paid.acc_id = played.acc_id AND paid.week > played.week
    GROUP BY ALL"""

SPEND_LABELS = f"""
    SELECT acc_id, week, least(survival_time, 64 - 7 * week) AS spend_days, future_payment,
        amount_spent * spend_days + future_payment AS total_amount_spent
    FROM ({FUTURE_PAYMENTS}) JOIN ({COMPLETE_LABELS}) USING (acc_id)"""

TARGET_BINS = f"""
    SELECT round_even(10 * total_amount_spent, 0)::BIGINT AS target_bin, count(*) AS n_rows,
        least(count(*), 46) AS n_capped, count(*) FILTER (total_amount_spent < 40) AS n_below_cutoff
    FROM ({SPEND_LABELS}) GROUP BY ALL"""
